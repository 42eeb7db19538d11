SELECT company, gl_account, month_start, sum(debit) AS debit, sum(credit) AS credit, count(*) AS line_count
FROM ${postings}
GROUP BY ALL
ORDER BY month_start NULLS FIRST, company NULLS FIRST, gl_account NULLS FIRST
