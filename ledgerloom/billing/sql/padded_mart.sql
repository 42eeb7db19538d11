WITH mart AS MATERIALIZED (SELECT * FROM ${billing_mart})
SELECT *, false AS is_placeholder FROM mart
UNION ALL BY NAME
SELECT *, unnest(generate_series(DATE '2024-03-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS billing_date,
       0 AS quantity, 0 AS unit_price, 0 AS amount_before_discount, 0 AS discount, 0 AS vat, 0 AS amount_payable,
       0 AS exchange_rate, true AS is_placeholder
FROM (SELECT DISTINCT company, channel, division, segment FROM mart)
