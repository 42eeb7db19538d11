SELECT l.*, bu, rule_label AS bu_detail,
       CASE new_company WHEN '=' THEN company ELSE new_company END AS new_company,
       CASE new_channel WHEN '=' THEN channel ELSE new_channel END AS new_channel,
       CASE new_division WHEN '=' THEN division ELSE new_division END AS new_division,
       reject_reason
FROM ${numbered_lines} l
LEFT JOIN (SELECT * FROM ${unit_fits} QUALIFY rule_id = min(rule_id) OVER (PARTITION BY line_id)) USING (line_id)
