SELECT * EXCLUDE (date_from, is_latest_usable) FROM ${gl_records}
