SELECT company, customer, gl_account, net FROM ${customer_closings} WHERE month_start = DATE '2024-01-01'
