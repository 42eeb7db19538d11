SELECT book, company, customer, gl_account, month_start, closing_debit, closing_credit
FROM stored_balances
QUALIFY balance_id = max(balance_id) OVER (PARTITION BY book, company, customer, gl_account, month_start)
