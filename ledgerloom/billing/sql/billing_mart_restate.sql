WITH reloaded AS MATERIALIZED (SELECT * FROM ${billing_load})
SELECT * FROM ${billing_mart} WHERE billing_date < DATE '2024-01-02'
UNION ALL
SELECT * FROM (WITH billing_lines AS (SELECT * FROM reloaded) SELECT * FROM ${billing_mart})
WHERE billing_date >= DATE '2024-01-02'
