SELECT company, document_number, posting_date, gl_account, customer, amount
FROM gl_lines
WHERE posting_date >= DATE '2022-01-01' AND posting_date < DATE '2024-03-01'
