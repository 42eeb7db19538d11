WITH RECURSIVE ties AS (
    SELECT customer, 'tax' AS kind, tax_id AS code FROM billing_lines WHERE customer <> ''
    UNION
    SELECT customer, 'group', group_code FROM customer_master WHERE customer <> ''
),
links AS (SELECT DISTINCT a.customer AS a, b.customer AS b FROM ties a JOIN ties b USING (kind, code) WHERE code <> ''),
reach (customer, other) AS (
    SELECT DISTINCT customer, customer FROM ties
    UNION
    SELECT customer, b FROM reach JOIN links ON a = other
)
SELECT customer, min(other) AS group_id, count(*) AS group_size, coalesce(sum(balance), 0) AS group_balance
FROM reach
LEFT JOIN (
    SELECT customer AS other, sum(amount) AS balance FROM gl_lines WHERE gl_account LIKE '131%' GROUP BY ALL
) USING (other)
GROUP BY ALL
