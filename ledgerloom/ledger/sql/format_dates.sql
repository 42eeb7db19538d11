SELECT company, document_number, posting_date, gl_account, customer, amount,
       strftime(posting_date, '%Y%m%d') AS compact_date, strftime(posting_date, '%Y-%m-%d') AS iso_date
FROM gl_lines
