-- One row per record, noting whether its pull is the latest usable or the latest unbroken one.
SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS record_number
FROM (
    SELECT *,
           fetched_at = max(fetched_at) FILTER (outcome = 'usable') OVER asked AS is_latest_usable,
           fetched_at = max(fetched_at) FILTER (outcome <> 'broken') OVER asked AS is_latest_unbroken
    FROM ${pages_with_outcome}
    WINDOW asked AS (PARTITION BY feed, date_from, request)
)
