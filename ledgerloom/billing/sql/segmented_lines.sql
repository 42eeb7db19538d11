WITH tested AS MATERIALIZED (SELECT *, 'segment' AS rule_set FROM ${restated_lines})
SELECT tested.* EXCLUDE (rule_set), rule_label AS segment
FROM tested
LEFT JOIN (SELECT * FROM ${fitting_rules} QUALIFY rule_id = min(rule_id) OVER (PARTITION BY line_id)) USING (line_id)
