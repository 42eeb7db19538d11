-- The trial balance as it follows from the stored closings of either seed month.
SELECT seed_month, gl_account, account_name,
       greatest(closing - debit + credit, 0) AS opening_debit, greatest(debit - credit - closing, 0) AS opening_credit,
       debit, credit, greatest(closing, 0) AS closing_debit, greatest(-closing, 0) AS closing_credit,
       company, month_start
FROM (
    SELECT *,
           coalesce(net, 0)
           + sum(debit - credit) OVER (PARTITION BY seed_month, company, gl_account ORDER BY month_start) AS closing
    FROM (SELECT *, unnest([DATE '2021-12-01', DATE '2023-12-01']) AS seed_month FROM ${join_with_default})
    JOIN ${listed_accounts} USING (gl_account)
    LEFT JOIN (
        SELECT month_start AS seed_month, company, gl_account,
               arg_max(coalesce(closing_debit, 0) - coalesce(closing_credit, 0), balance_id) AS net
        FROM stored_balances
        WHERE book = 'trial'
        GROUP BY ALL
    ) USING (seed_month, company, gl_account)
    WHERE month_start > seed_month
)
