SELECT entity, org_block, cost_center, department, month_start, sum(planned_cost) AS planned_cost
FROM staff_lines
WHERE line_kind = 'plan'
GROUP BY ALL
