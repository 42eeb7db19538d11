WITH stored AS (
    SELECT company, gl_account, arg_max(coalesce(closing_debit, 0) - coalesce(closing_credit, 0), balance_id) AS net
    FROM stored_balances
    WHERE book = 'trial' AND month_start = DATE '2021-12-01' AND gl_account LIKE '331%'
    GROUP BY ALL
), suppliers AS (
    SELECT * FROM ${payable_balances}
), remainders AS (
    SELECT company, gl_account, any_value(net) - coalesce(sum(opening_debit - opening_credit), 0) AS rest
    FROM stored
    LEFT JOIN (SELECT * FROM suppliers WHERE month_start = DATE '2022-01-01') USING (company, gl_account)
    GROUP BY company, gl_account
), balances AS (
    SELECT * FROM suppliers
    UNION ALL
    SELECT company, NULL, gl_account, greatest(rest, 0), greatest(-rest, 0), 0, 0,
           greatest(rest, 0), greatest(-rest, 0),
           month_start
    FROM remainders, ${calendar_months}
    WHERE month_start <= DATE '2024-02-01'
)
SELECT * FROM ${stored_trial_rows} WHERE (month_start >= DATE '2022-01-01' AND gl_account LIKE '331%') IS NOT TRUE
UNION ALL
SELECT gl_account, account_name, sum(COLUMNS('debit|credit')), company, month_start
FROM balances
LEFT JOIN ${listed_accounts} USING (gl_account)
GROUP BY ALL
