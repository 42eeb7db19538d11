WITH cells AS (SELECT company, gl_account, month_start FROM ${trial_cells})
SELECT company, gl_account, true AS is_listed, month_start FROM cells
UNION ALL
SELECT company, gl_account, false, unnest(generate_series(DATE '2022-01-01', DATE '2024-02-01', INTERVAL 1 MONTH))::DATE
FROM (SELECT company, gl_account FROM gl_lines EXCEPT SELECT company, gl_account FROM cells)
