SELECT page_id, record_number, quantity, amount_payable, discount, vat, total, amount_before_discount, weight,
       exchange_rate, unit_price
FROM ${billing_records}
