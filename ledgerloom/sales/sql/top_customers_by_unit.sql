SELECT bu, month_start,
       row_number() OVER (PARTITION BY bu, month_start ORDER BY revenue DESC, customer)::INTEGER AS place,
       customer, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY bu, month_start), 0) AS unit_share
FROM (
    SELECT bu, month_start, customer, sum(revenue) AS revenue
    FROM ${mart_revenue}
    WHERE bu IS NOT NULL AND customer IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
