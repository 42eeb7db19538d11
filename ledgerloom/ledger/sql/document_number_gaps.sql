WITH documents AS (
    SELECT document_number, regexp_replace(document_number, '[0-9]+$', '') AS series, posting_date,
           try_cast(regexp_extract(document_number, '[0-9]+$') AS DECIMAL(38, 0)) AS number
    FROM gl_lines
)
SELECT series, range_start, lag(number) OVER numbering + 1 AS first_missing, number - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count, lag(posted) OVER numbering AS posted_before,
       posted AS posted_after
FROM (
    SELECT series, number, if(number < 1000000000, 0, least(number - number % 100000000, 9900000000)) AS range_start,
           min(posting_date) AS posted
    FROM documents
    WHERE number IS NOT NULL
    GROUP BY ALL
)
WINDOW numbering AS (PARTITION BY series, range_start ORDER BY number)
QUALIFY missing_count > 0
UNION ALL BY NAME
SELECT count(DISTINCT document_number) AS unchecked_count FROM documents WHERE number IS NULL HAVING unchecked_count > 0
