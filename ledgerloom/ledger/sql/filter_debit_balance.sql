SELECT * FROM stored_balances WHERE book = 'receivable' AND closing_debit > 0
