SELECT DISTINCT b.company, billing_doc, billing_date, document_number, posting_date,
       (posting_date - billing_date)::INTEGER AS lag_days
FROM billing_lines b
JOIN gl_lines g ON g.company = b.company AND document_number = accounting_doc
WHERE cancelled IS NULL AND billing_doc IS NOT NULL AND g.gl_account LIKE '131%' AND lag_days BETWEEN 0 AND 7
