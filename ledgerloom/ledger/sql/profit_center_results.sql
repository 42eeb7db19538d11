SELECT company, profit_center, month_start, income, expense, income - expense AS profit,
       sum(income - expense) OVER (PARTITION BY company, profit_center, year(month_start) ORDER BY month_start)
           AS profit_ytd,
       billed
FROM (
    SELECT company, nullif(ltrim(profit_center, '0'), '') AS profit_center,
           date_trunc('month', day)::DATE AS month_start,
           coalesce(-sum(amount) FILTER (class IN ('5', '7')), 0) AS income,
           coalesce(sum(amount) FILTER (class IN ('6', '8')), 0) AS expense,
           coalesce(sum(amount) FILTER (class = 'billed'), 0) AS billed
    FROM (
        SELECT company, profit_center, posting_date AS day, gl_account[1] AS class, amount
        FROM gl_lines WHERE reversed_with IS NULL
        UNION ALL
        SELECT company, profit_center, billing_date, 'billed', total FROM billing_lines WHERE cancelled IS NULL
    )
    WHERE day IS NOT NULL AND class IN ('5', '6', '7', '8', 'billed')
    GROUP BY 1, 2, 3
)
