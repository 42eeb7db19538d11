SELECT customer, company, channel, division, reject_reason, count(*) AS line_count,
       min(billing_date) AS first_billed, max(billing_date) AS last_billed
FROM ${classified_lines}
WHERE billing_date >= DATE '2023-01-01' AND reject_reason IS NOT NULL
GROUP BY ALL
