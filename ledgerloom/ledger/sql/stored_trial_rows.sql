SELECT gl_account, account_name, opening_debit, opening_credit, debit, credit, closing_debit, closing_credit,
       company, month_start
FROM stored_balances
WHERE book = 'trial'
