WITH days AS (
    SELECT company, customer, posting_date, sum(debit) AS debit,
           sum(sum(debit)) OVER so_far AS debited, sum(sum(credit)) OVER so_far AS credited
    FROM ${postings}
    WHERE gl_account LIKE '131%' AND customer <> company AND posting_date IS NOT NULL
    GROUP BY company, customer, posting_date
    WINDOW so_far AS (PARTITION BY company, customer ORDER BY posting_date)
)
SELECT company, customer, d.posting_date, d.debit,
       greatest(0, least(d.debit, max(c.credited) - d.debited + d.debit)) AS settled_amount,
       d.debit - settled_amount AS open_amount,
       min(c.posting_date) FILTER (c.credited >= d.debited) AS settled_on
FROM days d
JOIN days c USING (company, customer)
WHERE d.debit > 0
GROUP BY company, customer, d.posting_date, d.debit, d.debited
