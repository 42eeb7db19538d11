WITH rated AS (
    SELECT *, nullif(upper(trim(currency, ' ')), '') AS money, date_trunc('month', billing_date) AS month_start
    FROM billing_lines
    WHERE cancelled IS NULL
), usual AS (
    SELECT money, month_start, quantile_disc(exchange_rate, 0.5) AS usual_rate
    FROM rated
    WHERE exchange_rate > 0
    GROUP BY ALL
)
SELECT company, billing_doc, billing_date, material, currency, unit_price, exchange_rate, usual_rate,
       CASE WHEN exchange_rate IS NULL AND money <> 'VND' THEN 'missing'
            WHEN exchange_rate <= 0 THEN 'not positive'
            WHEN exchange_rate NOT BETWEEN 0.9 * usual_rate AND 1.1 * usual_rate THEN 'implausible' END AS reason
FROM rated
LEFT JOIN usual USING (money, month_start)
WHERE reason IS NOT NULL
