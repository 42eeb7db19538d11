SELECT feed, date_from AS request_day, coalesce(outcome, 'missing') AS outcome,
       coalesce(page_count, 0) AS page_count, coalesce(record_count, 0) AS record_count
FROM (
    SELECT feed, unnest(generate_series(first_day, DATE '2024-02-10', INTERVAL 1 DAY))::DATE AS date_from
    FROM (VALUES ('gl', DATE '2023-12-12'), ('billing', DATE '2023-01-01')) AS feeds (feed, first_day)
)
LEFT JOIN ${latest_answers} USING (feed, date_from)
