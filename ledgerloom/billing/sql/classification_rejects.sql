SELECT customer, company, channel, division, reject_reason
FROM ${classified_lines}
WHERE billing_date >= DATE '2023-01-01' AND reject_reason IS NOT NULL
