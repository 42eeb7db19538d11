SELECT company, gl_account, month_start, sum(debit) AS debit, sum(credit) AS credit, count(*) AS line_count
FROM ${postings}
WHERE posting_date >= DATE '2022-01-01' AND reversed_with IS NULL
  AND gl_account NOT LIKE '131%' AND gl_account NOT LIKE '331%'
GROUP BY ALL
