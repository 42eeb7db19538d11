-- Parsed pages with the outcome of their pull.
SELECT *,
       CASE WHEN bool_or(records IS NULL) OVER pull THEN 'broken'
            WHEN sum(len(records)) OVER pull = 0 THEN 'empty'
            ELSE 'usable' END AS outcome
FROM (
    SELECT *, CASE feed WHEN 'pnl' THEN company WHEN 'billing_range' THEN date_to::VARCHAR END AS request
    FROM ${parsed_pages}
)
WINDOW pull AS (PARTITION BY feed, date_from, request, fetched_at)
