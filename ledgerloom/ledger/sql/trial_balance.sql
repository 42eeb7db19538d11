SELECT * EXCLUDE (seed_month) FROM ${trial_balance_by_seed} WHERE seed_month = DATE '2021-12-01'
