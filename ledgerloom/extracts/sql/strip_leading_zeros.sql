SELECT page_id, record_number,
       record ->> 'CUSTOMER' AS customer_sent, record ->> 'PROFIT_CENTER' AS profit_center_sent,
       nullif(ltrim(customer_sent, '0'), '') AS customer, nullif(ltrim(profit_center_sent, '0'), '') AS profit_center
FROM ${page_records}
WHERE feed = 'gl'
