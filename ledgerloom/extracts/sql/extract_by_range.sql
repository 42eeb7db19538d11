SELECT feed, date_from, request::DATE AS date_to, coalesce(outcome, 'missing') AS outcome,
       coalesce(page_count, 0) AS page_count, coalesce(record_count, 0) AS record_count
FROM (SELECT 'billing_range' AS feed, DATE '2023-12-12' AS date_from, '2024-02-10' AS request)
LEFT JOIN ${latest_answers} USING (feed, date_from, request)
