SELECT * EXCLUDE (seed_month) FROM ${trial_balance_by_seed} WHERE seed_month = DATE '2023-12-01'
UNION ALL
SELECT * FROM ${stored_trial_rows} WHERE month_start < DATE '2024-01-01'
