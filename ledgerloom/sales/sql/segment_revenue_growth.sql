SELECT segment, month_start, revenue, prior_year_revenue,
       CASE WHEN prior_year_revenue > 0 THEN (revenue - prior_year_revenue) / prior_year_revenue END AS growth,
       trailing_revenue
FROM (
    SELECT segment, report_month AS month_start, coalesce(sum(revenue) FILTER (age = 0), 0) AS revenue,
           CASE WHEN year(report_month) > 2022
                THEN coalesce(sum(revenue) FILTER (age = 12), 0) END AS prior_year_revenue,
           coalesce(sum(revenue) FILTER (age BETWEEN 0 AND 11), 0) AS trailing_revenue
    FROM (
        SELECT *, datediff('month', month_start, report_month) AS age
        FROM (
            SELECT segment, month_start, revenue,
                   unnest(generate_series(DATE '2022-01-01', DATE '2024-02-01', INTERVAL 1 MONTH))::DATE AS report_month
            FROM ${mart_revenue}
        )
    )
    GROUP BY segment, report_month
)
