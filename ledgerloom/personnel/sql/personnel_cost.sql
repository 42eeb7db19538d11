WITH reported AS (SELECT DATE '2023-07-01')
SELECT *, CASE WHEN heads <> 0 THEN coalesce(actual_cost, 0) / heads ELSE 0 END::DOUBLE AS cost_per_head
FROM ${month_report}
