WITH pulled AS (
    SELECT * FROM ${billing_records}
    WHERE feed = 'billing_range' AND is_latest_usable
      AND date_from = DATE '2023-12-12' AND date_to = DATE '2024-02-10'
)
SELECT * FROM billing_lines l WHERE NOT EXISTS (FROM pulled WHERE date_from <= l.billing_date)
UNION ALL
SELECT * EXCLUDE (page_id, record_number, feed, date_from, date_to, is_latest_usable)
FROM pulled
WHERE billing_date BETWEEN date_from AND date_to
