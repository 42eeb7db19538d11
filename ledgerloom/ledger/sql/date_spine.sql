SELECT DISTINCT company, customer, gl_account,
       unnest(generate_series(month_start, DATE '2024-03-01', INTERVAL 1 MONTH))::DATE AS month_start
FROM ${customer_movements}
