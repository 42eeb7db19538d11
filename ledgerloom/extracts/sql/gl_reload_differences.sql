WITH pulled AS (SELECT * FROM ${gl_records} WHERE is_latest_usable),
fresh AS (
    SELECT * EXCLUDE (page_id, record_number, date_from, is_latest_usable) FROM pulled WHERE posting_date = date_from
),
added AS (FROM fresh EXCEPT ALL FROM gl_lines),
removed AS (FROM gl_lines EXCEPT ALL FROM fresh)
SELECT date_from AS posting_date,
       (SELECT count(*) FROM gl_lines l WHERE l.posting_date = date_from) AS stored_count,
       (SELECT count(*) FROM fresh l WHERE l.posting_date = date_from) AS fresh_count,
       (SELECT count(*) FROM added l WHERE l.posting_date = date_from) AS added_count,
       (SELECT count(*) FROM removed l WHERE l.posting_date = date_from) AS removed_count,
       (SELECT coalesce(sum(amount), 0) FROM fresh l WHERE l.posting_date = date_from AND amount > 0)
       - (SELECT coalesce(sum(amount), 0) FROM gl_lines l WHERE l.posting_date = date_from AND amount > 0)
           AS amount_change,
       date_from BETWEEN DATE '2023-12-12' AND DATE '2024-02-10' AS in_lookback
FROM (SELECT DISTINCT date_from FROM pulled)
