SELECT company, vendor, count(*) AS item_count,
       coalesce(sum(amount) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(amount) FILTER (age > 90), 0) AS days_over_90,
       sum(amount) AS open_total, max(age)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2024-01-31' - posting_date AS age FROM gl_lines)
WHERE gl_account LIKE '331%' AND vendor <> company AND amount IS NOT NULL AND age >= 0
  AND (clearing_date IS NULL OR clearing_date > DATE '2024-01-31')
GROUP BY ALL
