-- How the latest pull of each request ended.
SELECT feed, date_from, request, outcome, count(*) AS page_count,
       CASE WHEN outcome = 'usable' THEN sum(len(records)) ELSE 0 END::BIGINT AS record_count
FROM (
    SELECT * FROM ${pages_with_outcome}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed, date_from, request)
)
GROUP BY feed, date_from, request, outcome
