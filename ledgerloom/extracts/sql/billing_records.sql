SELECT page_id, record_number, feed, date_from, date_to, is_latest_usable,
       t['COMPANY'] AS company, t['CHANNEL'] AS channel, t['DIVISION'] AS division,
       t['CREATED_BY'] AS created_by, d['CREATED_ON'] AS created_on, d['BILLING_DATE'] AS billing_date,
       t['BILLING_DOC'] AS billing_doc, t['DELIVERY_DOC'] AS delivery_doc, t['ACCOUNTING_DOC'] AS accounting_doc,
       t['PROFIT_CENTER'] AS profit_center, t['CUSTOMER_GROUP'] AS customer_group,
       t['SALES_OFFICE'] AS sales_office, t['SALES_GROUP'] AS sales_group, t['SALES_DISTRICT'] AS sales_district,
       t['GL_ACCOUNT'] AS gl_account, t['CUSTOMER'] AS customer, t['SALES_ORDER'] AS sales_order,
       t['MATERIAL'] AS material, t['MATERIAL_GROUP'] AS material_group,
       t['PRODUCT_HIERARCHY'] AS product_hierarchy, t['UOM'] AS uom, t['STORAGE_LOCATION'] AS storage_location,
       t['PLANT'] AS plant, try_cast(n['QUANTITY'] AS DECIMAL(18, 6)) AS quantity, t['BASE_UNIT'] AS base_unit,
       try_cast(n['AMOUNT_PAYABLE'] AS DECIMAL(20, 2)) AS amount_payable,
       try_cast(n['DISCOUNT'] AS DECIMAL(20, 2)) AS discount, try_cast(n['VAT'] AS DECIMAL(20, 2)) AS vat,
       try_cast(n['TOTAL'] AS DECIMAL(20, 2)) AS total, t['DELIVERY_ADDRESS'] AS delivery_address,
       t['CURRENCY'] AS currency, t['CREDIT_LIMIT'] AS credit_limit, t['TAX_ID'] AS tax_id,
       t['INVOICE_SERIES'] AS invoice_series, t['INVOICE_NUMBER'] AS invoice_number,
       d['INVOICE_DATE'] AS invoice_date, t['PAYMENT_TERM'] AS payment_term, d['DUE_DATE'] AS due_date,
       t['BILLING_TYPE'] AS billing_type, t['CANCELLED'] AS cancelled, d['ORDER_DATE'] AS order_date,
       d['DELIVERY_DATE'] AS delivery_date,
       try_cast(n['AMOUNT_BEFORE_DISCOUNT'] AS DECIMAL(20, 2)) AS amount_before_discount,
       try_cast(n['WEIGHT'] AS DECIMAL(18, 6)) AS weight, t['ORDER_TYPE'] AS order_type,
       try_cast(n['EXCHANGE_RATE'] AS DECIMAL(18, 6)) AS exchange_rate,
       try_cast(n['UNIT_PRICE'] AS DECIMAL(18, 6)) AS unit_price
FROM ${readable_records}
WHERE feed IN ('billing', 'billing_range')
