SELECT company, channel, division, billing_date, billing_doc, profit_center, customer_group, sales_office,
       sales_group, sales_district, gl_account, customer, material, material_group, uom, storage_location, plant,
       CASE WHEN division = '02' AND uom IN ('M', 'm') THEN weight ELSE quantity END AS quantity,
       (unit_price::DECIMAL(19, 6) * coalesce(exchange_rate, 1))::DECIMAL(37, 12) AS unit_price,
       (amount_before_discount * CASE currency WHEN 'USD' THEN 10 ELSE 1 END)::DECIMAL(38, 2) AS amount_before_discount,
       discount, vat, amount_payable, credit_limit, tax_id, payment_term, bu, sales_order, billing_type, order_type,
       exchange_rate, segment
FROM ${segmented_lines}
WHERE billing_date >= DATE '2022-01-01' AND cancelled IS NULL AND gl_account LIKE '511%'
  AND order_type NOT LIKE 'ZRE%' AND order_type NOT LIKE 'ZKO%'
