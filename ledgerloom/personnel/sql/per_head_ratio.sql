SELECT cost_center, month_start, heads,
       CASE WHEN heads <> 0 THEN planned_cost / heads ELSE 0 END::DOUBLE AS plan_per_head, cost_per_head
FROM ${personnel_cost_monthly}
