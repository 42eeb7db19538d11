SELECT 'customer_master' AS table_name, bu, division, channel, customer AS code, count(*) AS row_count,
       count(DISTINCT c) AS variant_count
FROM customer_master c
WHERE bu IS NOT NULL AND division IS NOT NULL AND channel IS NOT NULL AND customer IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'materials', NULL, NULL, NULL, material, count(*), count(DISTINCT m)
FROM materials m
WHERE material IS NOT NULL
GROUP BY material
HAVING count(*) > 1
