SELECT customer, row_number() OVER ranking AS place, revenue, sum(revenue) OVER ranking AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT customer, sum(revenue) AS revenue
    FROM ${mart_revenue}
    WHERE sales_year = 2023 AND customer IS NOT NULL
    GROUP BY ALL
)
WHERE revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, customer)
