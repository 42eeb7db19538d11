SELECT company, document_number, min(posting_date) AS posting_date, count(*) AS line_count,
       count(*) - count(amount) AS null_count, sum(debit) AS debit, sum(credit) AS credit,
       coalesce(sum(amount), 0) AS difference
FROM ${postings}
WHERE company IS NOT NULL AND document_number IS NOT NULL
GROUP BY ALL
HAVING difference <> 0 OR null_count > 0
