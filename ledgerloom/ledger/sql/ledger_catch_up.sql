-- A month of receivables is final once it is an anchor, so it misses the days that only later runs reload.
WITH pulled AS MATERIALIZED (
    SELECT * FROM ${gl_records} WHERE is_latest_usable AND date_from BETWEEN DATE '2023-12-12' AND DATE '2024-04-25'
), lines AS MATERIALIZED (
    SELECT *, date_trunc('month', posting_date)::DATE AS posted,
           if(posting_date BETWEEN DATE '2024-02-11' AND DATE '2024-03-31', is_stored, is_final) AS is_rolled
    FROM (
        SELECT *, true AS is_stored, posting_date NOT IN (SELECT date_from FROM pulled) AS is_final FROM gl_lines
        UNION ALL BY NAME
        SELECT *, false AS is_stored, true AS is_final FROM pulled WHERE posting_date = date_from
    )
), closings AS (
    SELECT book, company, if(book = 'trial', NULL, customer) AS customer, gl_account, month_start AS posted,
           arg_max(coalesce(closing_debit, 0) - coalesce(closing_credit, 0), balance_id) AS amount
    FROM stored_balances
    WHERE month_start = if(book = 'trial', DATE '2021-12-01', DATE '2024-01-01')
    GROUP BY 1, 2, 3, 4, 5
), grid AS (
    SELECT DISTINCT company, gl_account FROM ${trial_cells}
), entries AS (
    SELECT book, company, customer, gl_account, posted,
           sum(greatest(amount, 0)) AS up, sum(greatest(-amount, 0)) AS down
    FROM (
        SELECT * FROM closings
        UNION ALL
        SELECT 'trial', company, NULL, gl_account, DATE '2021-12-01', 0 FROM grid
        UNION ALL
        SELECT 'trial', company, NULL, gl_account, posted, amount
        FROM lines
        WHERE is_final AND posted >= DATE '2022-01-01' AND reversed_with IS NULL
          AND gl_account[:3] NOT IN ('131', '331')
        UNION ALL
        SELECT 'receivable', company, customer, gl_account, posted, amount
        FROM lines
        WHERE is_rolled AND posted >= DATE '2024-02-01' AND gl_account LIKE '131%'
    )
    GROUP BY ALL
), rolled AS (
    SELECT book, company, customer, gl_account, month::DATE AS month_start,
           sum(if(posted < month, up - down, 0)) AS opening, sum(if(posted = month, up, 0)) AS debit,
           sum(if(posted = month, down, 0)) AS credit, sum(up - down) AS closing
    FROM entries
    JOIN generate_series(DATE '2022-01-01', DATE '2024-05-01', INTERVAL 1 MONTH) AS months (month) ON month >= posted
    WHERE if(book = 'trial', month <= DATE '2024-04-01', month >= DATE '2024-02-01' AND customer <> company)
    GROUP BY 1, 2, 3, 4, 5
), refreshed AS MATERIALIZED (
    SELECT book, company, gl_account, month_start, account_name,
           greatest(opening, 0) AS opening_debit, greatest(-opening, 0) AS opening_credit, debit, credit,
           greatest(closing, 0) AS closing_debit, greatest(-closing, 0) AS closing_credit
    FROM rolled
    LEFT JOIN ${listed_accounts} USING (gl_account)
    WHERE book = 'receivable' OR EXISTS (FROM grid WHERE company = rolled.company AND gl_account = rolled.gl_account)
    UNION ALL BY NAME
    SELECT * FROM stored_balances WHERE book = 'receivable' AND month_start = DATE '2024-01-01'
)
SELECT * FROM (WITH stored_balances AS (SELECT * FROM refreshed) SELECT * FROM ${receivables_rollup})
