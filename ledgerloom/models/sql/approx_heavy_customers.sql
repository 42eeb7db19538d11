SELECT customer, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM gl_lines
WHERE customer <> ''
GROUP BY customer
QUALIFY line_estimate * 200 >= total_lines
