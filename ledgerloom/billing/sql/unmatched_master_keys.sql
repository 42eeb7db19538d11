WITH revenue AS MATERIALIZED (SELECT * FROM ${project_columns})
SELECT 'customer_master' AS table_name, bu, division, channel, customer AS code, count(*) AS line_count,
       coalesce(sum(amount_payable), 0) AS amount_payable
FROM revenue ANTI JOIN customer_master USING (bu, division, channel, customer)
GROUP BY ALL
UNION ALL
SELECT 'materials', NULL, NULL, NULL, material, count(*), coalesce(sum(amount_payable), 0)
FROM revenue ANTI JOIN materials USING (material)
GROUP BY material
