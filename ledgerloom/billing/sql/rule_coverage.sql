WITH fits AS (
    SELECT * FROM ${unit_fits}
    UNION ALL
    (WITH tested AS (SELECT *, 'segment' AS rule_set FROM ${restated_lines}) SELECT * FROM ${fitting_rules})
)
SELECT rule_id, rule_set, count(line_id) AS fit_count, count(*) FILTER (decides) AS decided_count,
       coalesce(sum(amount_payable) FILTER (decides), 0) AS decided_amount
FROM billing_rules
LEFT JOIN (
    SELECT rule_id, line_id, rule_id = min(rule_id) OVER (PARTITION BY rule_set, line_id) AS decides FROM fits
) USING (rule_id)
LEFT JOIN ${numbered_lines} USING (line_id)
GROUP BY ALL
