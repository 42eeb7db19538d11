SELECT *, CASE WHEN revenue > 0 THEN receivables / revenue * day(last_day(month_start)) END AS days_outstanding
FROM (
    SELECT company, report_month AS month_start,
           coalesce(sum(amount) FILTER (gl_account LIKE '131%' AND p.month_start <= report_month), 0) AS receivables,
           coalesce(-sum(amount) FILTER (gl_account LIKE '511%' AND p.month_start = report_month), 0) AS revenue
    FROM (
        SELECT *, unnest(generate_series(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS report_month
        FROM ${postings}
        WHERE company IS NOT NULL AND posting_date IS NOT NULL
    ) p
    GROUP BY ALL
)
