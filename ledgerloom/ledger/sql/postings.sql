-- Ledger lines with their month and their amount on either side.
SELECT *, date_trunc('month', posting_date)::DATE AS month_start,
       CASE WHEN amount > 0 THEN amount ELSE 0 END AS debit, CASE WHEN amount < 0 THEN -amount ELSE 0 END AS credit
FROM gl_lines
