SELECT company, customer, gl_account, net IS NULL AS is_new, coalesce(net, 0) AS net, coalesce(debit, 0) AS debit,
       coalesce(credit, 0) AS credit
FROM ${resume_balances}
FULL JOIN (SELECT * FROM ${customer_movements} WHERE month_start = DATE '2024-02-01')
    USING (company, customer, gl_account)
