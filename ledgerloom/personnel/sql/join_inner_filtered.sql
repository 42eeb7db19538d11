SELECT company, cost_center, gl_account, month_start, sum(amount) AS amount, listings
FROM ${postings}
JOIN (
    SELECT company, cost_center, gl_account, count(*) AS listings
    FROM cost_accounts WHERE commitment LIKE '10%' GROUP BY ALL
) USING (company, cost_center, gl_account)
GROUP BY ALL
