SELECT company, document_number, posting_date, gl_account, customer, amount
FROM gl_lines
WHERE reversed_with IS NULL
