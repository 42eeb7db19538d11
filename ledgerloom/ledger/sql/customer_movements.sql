SELECT company, customer, gl_account, month_start, sum(debit) AS debit, sum(credit) AS credit, count(*) AS line_count
FROM ${postings}
WHERE gl_account LIKE '131%' AND customer <> company
GROUP BY ALL
