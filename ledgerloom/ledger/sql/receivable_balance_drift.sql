SELECT company, customer, gl_account, coalesce(stored.net, 0) AS stored_net,
       coalesce(seed.net, 0) + coalesce(moved, 0) AS ledger_net, stored_net - ledger_net AS drift
FROM (SELECT * FROM ${customer_closings} WHERE month_start = DATE '2024-01-01') AS stored
FULL JOIN (SELECT * FROM ${customer_closings} WHERE month_start = DATE '2021-12-01') AS seed
    USING (company, customer, gl_account)
FULL JOIN (
    SELECT company, customer, gl_account, sum(debit - credit) AS moved
    FROM ${customer_movements}
    WHERE month_start BETWEEN DATE '2022-01-01' AND DATE '2024-01-01'
    GROUP BY ALL
) USING (company, customer, gl_account)
WHERE drift <> 0
