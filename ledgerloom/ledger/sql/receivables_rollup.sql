SELECT * FROM ${stored_trial_rows} WHERE (month_start >= DATE '2024-01-01' AND gl_account LIKE '131%') IS NOT TRUE
UNION ALL
SELECT gl_account, a.account_name, coalesce(sum(COLUMNS('debit|credit')), 0), company, month_start
FROM stored_balances
LEFT JOIN ${listed_accounts} a USING (gl_account)
WHERE book = 'receivable' AND month_start >= DATE '2024-01-01' AND gl_account LIKE '131%' AND closing_debit > 0
GROUP BY ALL
