WITH misdated AS (
    SELECT page_id, count(*) AS misdated
    FROM ${readable_records}
    WHERE feed <> 'pnl'
      AND (d[if(feed = 'gl', 'POSTING_DATE', 'BILLING_DATE')]
           BETWEEN date_from AND if(feed = 'billing_range', date_to, date_from)) IS NOT TRUE
    GROUP BY page_id
), pulls AS (
    SELECT feed, if(feed = 'pnl', company, NULL) AS company, date_from,
           if(feed = 'billing_range', date_to, NULL) AS date_to, fetched_at, outcome AS pull_state,
           count(*) AS page_count, count(*) - count(records) AS broken_count,
           sum(if(outcome = 'usable', len(records), 0))::BIGINT AS record_count,
           sum(if(outcome = 'usable', coalesce(misdated, 0), 0))::BIGINT AS misdated_count
    FROM ${pages_with_outcome}
    LEFT JOIN misdated USING (page_id)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *,
       fetched_at IS NOT DISTINCT FROM
           max(fetched_at) FILTER (pull_state = 'usable' OR feed = 'pnl' AND pull_state = 'empty')
           OVER (PARTITION BY feed, company, date_from, date_to) AS in_force
FROM pulls
