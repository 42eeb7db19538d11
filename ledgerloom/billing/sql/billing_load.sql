WITH pulled AS (
    SELECT * FROM ${billing_records}
    WHERE feed = 'billing' AND is_latest_usable AND date_from BETWEEN DATE '2023-01-01' AND DATE '2024-02-10'
)
SELECT * FROM billing_lines l WHERE NOT EXISTS (FROM pulled WHERE date_from = l.billing_date)
UNION ALL
SELECT * EXCLUDE (page_id, record_number, feed, date_from, date_to, is_latest_usable)
FROM pulled
WHERE billing_date = date_from
