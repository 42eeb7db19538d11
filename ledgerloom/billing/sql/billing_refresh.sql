WITH reloaded AS MATERIALIZED (SELECT * FROM ${billing_load})
SELECT * EXCLUDE (is_placeholder) FROM (WITH billing_lines AS (SELECT * FROM reloaded) SELECT * FROM ${padded_mart})
