SELECT *, sum(difference) OVER (PARTITION BY seller, buyer ORDER BY month_start) AS open_difference
FROM (
    SELECT seller, buyer, month_start, sum(owed) AS receivable_change, sum(owing) AS payable_change,
           sum(owed - owing) AS difference
    FROM (
        SELECT company AS seller, customer AS buyer, month_start, debit - credit AS owed, 0 AS owing
        FROM ${postings} WHERE gl_account LIKE '131%'
        UNION ALL
        SELECT vendor, company, month_start, 0, credit - debit FROM ${postings} WHERE gl_account LIKE '331%'
    )
    WHERE month_start IS NOT NULL AND seller <> buyer
      AND seller IN (SELECT company FROM gl_lines) AND buyer IN (SELECT company FROM gl_lines)
    GROUP BY ALL
)
