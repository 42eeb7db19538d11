SELECT *, actual_cost - planned_cost::DECIMAL(38, 8) AS cost_variance,
       CASE WHEN heads <> 0 THEN actual_cost / heads ELSE 0 END::DOUBLE AS cost_per_head
FROM (
    SELECT cost_center, month_start, coalesce(planned_cost, 0) AS planned_cost, coalesce(heads, 0)::BIGINT AS heads,
           coalesce(amount, 0) * 0.000001 AS actual_cost
    FROM (
        SELECT cost_center, date_trunc('month', month_start)::DATE AS month_start,
               sum(planned_cost) FILTER (line_kind = 'plan') AS planned_cost,
               sum(heads) FILTER (line_kind = 'heads') AS heads
        FROM staff_lines
        WHERE line_kind IN ('plan', 'heads')
        GROUP BY 1, 2
    )
    FULL JOIN (
        SELECT cost_center, month_start, sum(amount) AS amount
        FROM ${postings}
        SEMI JOIN (FROM cost_accounts WHERE commitment LIKE '10%') USING (company, cost_center, gl_account)
        GROUP BY ALL
    ) USING (cost_center, month_start)
)
WHERE cost_center IS NOT NULL AND month_start IS NOT NULL
