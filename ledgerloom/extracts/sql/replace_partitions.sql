WITH pulled AS (SELECT * FROM ${gl_records} WHERE is_latest_usable)
SELECT * FROM gl_lines l WHERE NOT EXISTS (FROM pulled WHERE date_from = l.posting_date)
UNION ALL
SELECT * EXCLUDE (page_id, record_number, date_from, is_latest_usable) FROM pulled WHERE posting_date = date_from
