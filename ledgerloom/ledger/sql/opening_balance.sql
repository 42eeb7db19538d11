SELECT company, customer, gl_account, month_start, debit, credit, closing_debit - closing_credit AS closing,
       opening_debit - opening_credit AS opening
FROM ${receivables_by_anchor}
WHERE anchor = DATE '2021-12-01' AND is_active
