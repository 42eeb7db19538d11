SELECT company, customer, gl_account, coalesce(net, 0) + coalesce(moved, 0) AS balance,
       coalesce(line_count, 0) AS line_count, last_debit_date, last_credit_date
FROM (SELECT * FROM ${customer_closings} WHERE month_start = DATE '2021-12-01')
FULL JOIN (
    SELECT company, customer, gl_account, sum(amount) AS moved, count(*) AS line_count,
           max(posting_date) FILTER (amount > 0) AS last_debit_date,
           max(posting_date) FILTER (amount < 0) AS last_credit_date
    FROM gl_lines
    WHERE gl_account LIKE '131%' AND customer <> company AND posting_date >= DATE '2022-01-01'
    GROUP BY ALL
) USING (company, customer, gl_account)
