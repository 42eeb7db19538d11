SELECT posting_date, count(*) AS line_count, sum(greatest(amount, 0)) AS debit, sum(greatest(-amount, 0)) AS credit
FROM (
    SELECT * FROM gl_lines WHERE (posting_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-10') IS NOT TRUE
    UNION ALL
    SELECT * FROM ${replace_partitions} WHERE posting_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-10'
)
GROUP BY ALL
