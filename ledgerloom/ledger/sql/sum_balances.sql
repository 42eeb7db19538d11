SELECT company, gl_account, month_start, coalesce(sum(COLUMNS('debit|credit')), 0)
FROM stored_balances
WHERE book = 'receivable'
GROUP BY ALL
