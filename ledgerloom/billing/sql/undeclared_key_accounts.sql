SELECT customer, company, division, count(*) AS line_count, coalesce(sum(amount_payable), 0) AS amount_payable,
       min(billing_date) AS first_billed
FROM billing_lines l
WHERE billing_date >= DATE '2023-01-01' AND company IN ('1000', '1010') AND channel = '02' AND customer <> ''
  AND NOT EXISTS (FROM customer_master c WHERE c.customer = l.customer AND region IN ('MB', 'MN'))
GROUP BY ALL
