SELECT company, date_from AS month_start,
       row_number() OVER (PARTITION BY company, date_from ORDER BY page_id, r.record_number) AS record_number,
       t['LABEL'] AS line_label, try_cast(n['VALUE'] AS DECIMAL(20, 2)) AS line_value
FROM ${readable_records} AS r
WHERE feed = 'pnl' AND is_latest_unbroken AND day(date_from) = 1
  AND date_from BETWEEN DATE '2022-01-01' AND DATE '2024-02-01'
  AND company IN ('1000', '1100', '2000', '3000', '4000', '5000', '6000')
