SELECT cost_center, sum(amount) * 0.000001 AS actual_cost
FROM gl_lines
JOIN cost_accounts USING (company, cost_center, gl_account)
WHERE commitment LIKE '10%'
GROUP BY ALL
