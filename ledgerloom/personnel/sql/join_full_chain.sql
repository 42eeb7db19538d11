WITH reported AS (SELECT DATE '2024-01-01')
SELECT * FROM ${month_report}
