SELECT page_id, record_number, date_from, is_latest_usable,
       d['DOCUMENT_DATE'] AS document_date, d['POSTING_DATE'] AS posting_date,
       t['DOCUMENT_NUMBER'] AS document_number, t['USER_NAME'] AS user_name, t['MATERIAL'] AS material,
       nullif(ltrim(t['CUSTOMER'], '0'), '') AS customer, t['CREDIT_CONTROL_AREA'] AS credit_control_area,
       t['POSTING_KEY'] AS posting_key, try_cast(n['AMOUNT'] AS DECIMAL(20, 2)) AS amount,
       t['LINE_TEXT'] AS line_text, nullif(ltrim(t['PROFIT_CENTER'], '0'), '') AS profit_center,
       t['GL_ACCOUNT'] AS gl_account, t['REVERSED_WITH'] AS reversed_with,
       t['DEBIT_OR_CREDIT'] AS debit_or_credit, t['COST_CENTER'] AS cost_center, t['PLANT'] AS plant,
       t['COMPANY'] AS company, t['FISCAL_PERIOD'] AS fiscal_period, d['CLEARING_DATE'] AS clearing_date,
       t['VENDOR'] AS vendor
FROM ${readable_records}
WHERE feed = 'gl'
