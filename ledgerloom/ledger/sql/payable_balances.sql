SELECT company, vendor, gl_account, greatest(opening, 0) AS opening_debit, greatest(-opening, 0) AS opening_credit,
       debit, credit, greatest(closing, 0) AS closing_debit, greatest(-closing, 0) AS closing_credit, month_start
FROM (
    SELECT company, vendor, gl_account, m.month_start,
           coalesce(sum(amount) FILTER (p.month_start < m.month_start), 0) AS opening,
           coalesce(sum(debit) FILTER (p.month_start = m.month_start), 0) AS debit,
           coalesce(sum(credit) FILTER (p.month_start = m.month_start), 0) AS credit,
           coalesce(sum(amount), 0) AS closing
    FROM ${postings} p
    JOIN ${calendar_months} m ON m.month_start BETWEEN p.month_start AND DATE '2024-02-01'
    WHERE gl_account LIKE '331%' AND vendor <> company
    GROUP BY ALL
)
