SELECT company, document_number, posting_date, gl_account, customer, amount,
       year(posting_date)::INTEGER AS posting_year, month(posting_date)::INTEGER AS posting_month, month_start
FROM ${postings}
