SELECT company, document_number, billed_amount, posted_amount,
       coalesce(billed_amount, 0) - coalesce(posted_amount, 0) AS difference,
       CASE WHEN posted_amount IS NULL THEN 'not_posted' WHEN billed_amount IS NULL THEN 'not_billed'
            WHEN billed_amount = posted_amount THEN 'equal' ELSE 'differs' END AS outcome
FROM (
    SELECT company, accounting_doc AS document_number, coalesce(sum(total), 0) AS billed_amount
    FROM billing_lines WHERE gl_account LIKE '511%' AND cancelled IS NULL GROUP BY ALL
)
FULL JOIN (
    SELECT company, document_number, coalesce(-sum(amount), 0) AS posted_amount
    FROM gl_lines WHERE gl_account LIKE '511%' AND reversed_with IS NULL GROUP BY ALL
) USING (company, document_number)
WHERE company IS NOT NULL AND document_number IS NOT NULL
