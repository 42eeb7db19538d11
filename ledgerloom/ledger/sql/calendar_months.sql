SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
