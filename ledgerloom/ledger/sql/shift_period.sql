SELECT company, document_number, posting_date, gl_account, customer, amount,
       (month_start - INTERVAL 1 MONTH)::DATE AS previous_month, (month_start + INTERVAL 1 MONTH)::DATE AS next_month,
       make_date(year(posting_date) + 1, 1, 1) AS next_year, posting_date + 60 AS reloaded_until
FROM ${postings}
