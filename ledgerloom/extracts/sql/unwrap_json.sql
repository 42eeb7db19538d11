SELECT page_id, record_number, feed, len(json_keys(record))::INTEGER AS field_count
FROM ${page_records}
