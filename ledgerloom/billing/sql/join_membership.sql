SELECT billing_doc, billing_date, customer, material,
       EXISTS (FROM customer_master c WHERE c.customer = l.customer AND region = 'MB') AS is_northern
FROM billing_lines l
