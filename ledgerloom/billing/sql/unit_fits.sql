WITH tested AS (SELECT *, 'unit' AS rule_set FROM ${numbered_lines})
SELECT * FROM ${fitting_rules}
