SELECT billing_doc, billing_date, customer, material, gl_account LIKE '511%' AS is_revenue_account,
       order_type NOT LIKE 'ZRE%' AND order_type NOT LIKE 'ZKO%' AS is_sales_order,
       customer IN ('1000', '1100', '1300', '2000', '3000', '4000', '5000', '6000') AS is_group_customer
FROM billing_lines
