-- The report of the month in `reported`, which the including query defines.
SELECT plan.*, heads, actual_cost
FROM (SELECT * FROM ${sum_by_keys} WHERE month_start = (FROM reported)) AS plan
FULL JOIN (
    SELECT cost_center, sum(amount) * 0.000001 AS actual_cost
    FROM ${postings}
    JOIN cost_accounts USING (company, cost_center, gl_account)
    WHERE commitment LIKE '10%' AND month_start = (FROM reported)
    GROUP BY ALL
) AS actual ON actual.cost_center = plan.cost_center
FULL JOIN (
    SELECT cost_center, sum(heads)::BIGINT AS heads
    FROM staff_lines
    WHERE line_kind = 'heads' AND month_start = (FROM reported)
    GROUP BY ALL
) AS staff ON staff.cost_center = plan.cost_center
