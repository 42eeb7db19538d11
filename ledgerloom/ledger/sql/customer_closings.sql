SELECT company, customer, gl_account, month_start,
       (coalesce(closing_debit, 0) - coalesce(closing_credit, 0))::DECIMAL(38, 2) AS net
FROM stored_balances
WHERE book = 'receivable' AND customer <> company AND gl_account IS NOT NULL
QUALIFY balance_id = max(balance_id) OVER (PARTITION BY company, customer, gl_account, month_start)
