SELECT billing_doc, billing_date, customer, material, currency, unit_price,
       (unit_price::DECIMAL(19, 6) * coalesce(exchange_rate, 1))::DECIMAL(37, 12) AS local_price
FROM billing_lines
