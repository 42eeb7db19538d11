WITH reloaded AS MATERIALIZED (SELECT * FROM ${gl_load}),
refreshed AS MATERIALIZED (
    WITH gl_lines AS (SELECT * FROM reloaded)
    SELECT 'trial' AS book, * FROM ${trial_balance}
    UNION ALL BY NAME
    SELECT 'receivable' AS book, * FROM ${receivable_balances}
    UNION ALL BY NAME
    SELECT * FROM stored_balances WHERE book = 'receivable' AND month_start = DATE '2024-01-01'
)
SELECT * FROM (WITH stored_balances AS (SELECT * FROM refreshed) SELECT * FROM ${receivables_rollup})
