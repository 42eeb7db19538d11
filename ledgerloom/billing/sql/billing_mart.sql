SELECT l.company, channel, division, billing_date, billing_doc, profit_center, customer_group, l.sales_office,
       l.sales_group, l.sales_district, gl_account, customer, material, material_group, uom, storage_location, plant,
       quantity, unit_price, amount_before_discount, discount, vat, amount_payable, credit_limit, tax_id,
       payment_term, bu, c.sales_district AS customer_district, sales_order, region, area, sales_director,
       sales_manager, region_head, group_code, area_manager, billing_type, order_type, exchange_rate,
       material_description, customer_name, segment
FROM ${project_columns} l
LEFT JOIN customer_master c USING (bu, division, channel, customer)
LEFT JOIN materials USING (material)
