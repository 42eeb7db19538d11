SELECT company, customer, gl_account, month_start, debit, credit, closing_debit - closing_credit AS closing
FROM ${receivable_balances_rebuild}
