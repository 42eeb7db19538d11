SELECT company, document_number, posting_date, gl_account, customer, amount
FROM gl_lines
WHERE gl_account NOT LIKE '131%' AND gl_account NOT LIKE '331%'
