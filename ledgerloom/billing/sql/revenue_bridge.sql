SELECT company, date_trunc('month', billing_date)::DATE AS month_start,
       CASE WHEN billing_date IS NULL OR billing_date < DATE '2022-01-01' THEN 'out_of_period'
            WHEN cancelled IS NOT NULL THEN 'cancelled'
            WHEN order_type IS NULL OR order_type LIKE 'ZRE%' OR order_type LIKE 'ZKO%' THEN 'order_type'
            WHEN gl_account IS NULL OR gl_account NOT LIKE '511%' THEN 'account'
            WHEN new_company IS NULL AND reject_reason IS NOT NULL THEN 'rejected'
            WHEN new_company IS NULL THEN 'excluded'
            ELSE 'revenue' END AS outcome,
       count(*) AS line_count, coalesce(sum(amount_payable), 0) AS amount_payable
FROM ${classified_lines}
GROUP BY ALL
