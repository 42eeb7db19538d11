WITH requests AS (
    SELECT day::DATE AS request_day, company_from::BIGINT AS company_from, company_to::BIGINT AS company_to,
           account_from::BIGINT AS account_from, account_to
    FROM generate_series(DATE '2023-12-12', DATE '2024-02-10', INTERVAL 1 DAY) AS days (day),
         (VALUES (0, 1000), (1001, 1999), (2000, 7000)) AS companies (company_from, company_to),
         (VALUES (0, 49999999), (50000000, 91111040000)) AS accounts (account_from, account_to)
), sent AS (
    SELECT date_from, try_cast(company AS BIGINT) AS company, try_cast(gl_account AS BIGINT) AS account, amount
    FROM ${gl_records}
    WHERE regexp_full_match(company, '[0-9]+') AND regexp_full_match(gl_account, '[0-9]+')
      AND page_id IN (
          SELECT page_id FROM erp_pages WHERE feed = 'gl'
          QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY date_from)
      )
)
SELECT r.*,
       CASE WHEN a.outcome IS NULL THEN 'missing' WHEN a.outcome = 'broken' THEN 'broken'
            WHEN count(s.company) = 0 THEN 'empty' ELSE 'usable' END AS outcome,
       count(s.company) AS record_count,
       sum(greatest(s.amount, 0)) AS debit, sum(greatest(-s.amount, 0)) AS credit
FROM requests r
LEFT JOIN ${latest_answers} a ON a.feed = 'gl' AND a.date_from = request_day
LEFT JOIN sent s ON a.outcome = 'usable' AND s.date_from = request_day
    AND s.company BETWEEN company_from AND company_to AND s.account BETWEEN account_from AND account_to
GROUP BY request_day, company_from, company_to, account_from, account_to, a.outcome
