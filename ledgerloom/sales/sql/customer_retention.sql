SELECT bu, report_month AS month_start,
       count(customer) FILTER (is_active) AS active_count,
       count(customer) FILTER (first_month = report_month) AS new_count,
       count(customer) FILTER (is_active AND was_active) AS kept_count,
       count(customer) FILTER (is_active AND NOT was_active AND first_month < report_month) AS returning_count,
       count(customer) FILTER (was_active AND NOT is_active) AS lapsed_count
FROM (
    SELECT bu, customer, report_month, min(month_start) AS first_month,
           bool_or(month_start = report_month) AS is_active,
           bool_or(datediff('month', month_start, report_month) = 1) AS was_active
    FROM (
        SELECT bu, customer, month_start,
               unnest(generate_series(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS report_month
        FROM ${mart_revenue}
        WHERE bu IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY ALL
