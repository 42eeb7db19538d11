SELECT * FROM gl_lines WHERE posting_date IS NULL OR posting_date < DATE '2024-01-01'
UNION ALL
SELECT * EXCLUDE (page_id, record_number, date_from, is_latest_usable)
FROM ${gl_records}
WHERE is_latest_usable AND posting_date = date_from AND date_from >= DATE '2024-01-01'
