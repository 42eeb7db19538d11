WITH managers AS (
    SELECT company, area_manager, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(target_amount), 0) AS target_amount
    FROM (FROM ${mart_revenue} UNION ALL BY NAME FROM sales_targets)
    WHERE year(coalesce(billing_date, period_date)) = 2023 AND company IS NOT NULL AND area_manager <> ''
    GROUP BY ALL
),
rated AS (SELECT *, CASE WHEN target_amount > 0 THEN revenue / target_amount END AS attainment FROM managers)
SELECT *,
       CASE WHEN attainment IS NOT NULL
            THEN 1 + (SELECT count(*) FROM rated o WHERE o.company = r.company AND o.attainment > r.attainment)
       END AS place
FROM rated r
