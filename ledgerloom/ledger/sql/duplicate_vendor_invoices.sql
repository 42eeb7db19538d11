SELECT *, lag(document_number) OVER charge AS previous_document,
       (posting_date - lag(posting_date) OVER charge)::INTEGER AS days_apart
FROM (
    SELECT company, vendor, amount, document_number, min(posting_date) AS posting_date
    FROM gl_lines
    WHERE gl_account LIKE '331%' AND amount < 0 AND reversed_with IS NULL AND company IS NOT NULL
      AND vendor IS NOT NULL AND document_number IS NOT NULL AND posting_date IS NOT NULL
    GROUP BY ALL
)
WINDOW charge AS (PARTITION BY company, vendor, amount ORDER BY posting_date, document_number)
QUALIFY days_apart <= 7
