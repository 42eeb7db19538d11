SELECT company, gl_account, account_name, unnest(months) AS month_start
FROM (
    SELECT *, unnest(['1000', '1100', '1300', '2000', '3000', '4000', '5000', '6000']) AS company,
           (SELECT list(month_start) FROM ${calendar_months} WHERE month_start <= DATE '2024-02-01') AS months
    FROM ${listed_accounts}
)
