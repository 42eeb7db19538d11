SELECT billing_doc, billing_date, customer, material, currency,
       (amount_before_discount * CASE currency WHEN 'USD' THEN 10 ELSE 1 END)::DECIMAL(38, 2) AS amount_before_discount
FROM billing_lines
