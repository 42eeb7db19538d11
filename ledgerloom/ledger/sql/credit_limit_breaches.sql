SELECT customer, posting_date, balance, credit_limit, balance - credit_limit AS excess
FROM (
    SELECT customer, posting_date,
           sum(coalesce(sum(amount), 0)) OVER (PARTITION BY customer ORDER BY posting_date) AS balance
    FROM gl_lines
    WHERE gl_account LIKE '131%' AND customer <> '' AND posting_date IS NOT NULL
    GROUP BY customer, posting_date
)
ASOF JOIN (
    SELECT customer, billing_date AS posting_date, max(try_cast(credit_limit AS DECIMAL(38, 2))) AS credit_limit
    FROM billing_lines
    WHERE regexp_full_match(credit_limit, '[0-9]{1,18}') AND billing_date IS NOT NULL
    GROUP BY ALL
) USING (customer, posting_date)
WHERE balance > credit_limit
