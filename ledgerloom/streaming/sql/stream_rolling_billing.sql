SELECT company, billing_date + later AS last_day, count(*) AS line_count,
       coalesce(sum(amount_payable), 0) AS amount_payable
FROM (SELECT *, unnest(range(7))::INTEGER AS later FROM billing_lines)
WHERE billing_date IS NOT NULL AND cancelled IS NULL
GROUP BY ALL
