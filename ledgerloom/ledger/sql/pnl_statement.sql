SELECT latest.* EXCLUDE (company, month_start, fetched_at, is_latest_unbroken), month_start, company
FROM (
    SELECT month_start, unnest(['1000', '1100', '2000', '3000', '4000', '5000', '6000']) AS company
    FROM (VALUES (DATE '2024-01-01'), (DATE '2024-02-01')) AS months (month_start)
)
LEFT JOIN (SELECT * FROM ${statement_versions} WHERE is_latest_unbroken) AS latest USING (company, month_start)
