SELECT company, document_number, posting_date, gl_account, customer, amount, debit, credit FROM ${postings}
