SELECT *, revenue / nullif(target_amount, 0) AS attainment, sum(revenue) OVER so_far AS revenue_ytd,
       sum(target_amount) OVER so_far AS target_ytd
FROM (
    SELECT company, channel, division, date_trunc('month', coalesce(billing_date, period_date))::DATE AS month_start,
           coalesce(sum(amount_before_discount), 0) - coalesce(sum(discount), 0) AS revenue,
           coalesce(sum(target_amount), 0) AS target_amount
    FROM (FROM ${padded_mart} UNION ALL BY NAME FROM sales_targets)
    GROUP BY ALL
)
WHERE year(month_start) IN (2023, 2024)
WINDOW so_far AS (PARTITION BY company, channel, division, year(month_start) ORDER BY month_start)
