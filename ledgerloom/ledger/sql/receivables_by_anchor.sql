-- Customer balances through March 2024 as they follow from the stored closings of either anchor month.
WITH entries AS (
    SELECT * FROM (SELECT *, unnest([DATE '2021-12-01', DATE '2024-01-01']) AS anchor FROM ${customer_movements})
    WHERE month_start > anchor
    UNION ALL BY NAME
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start), month_start AS anchor
    FROM ${customer_closings}
),
balances AS (
    SELECT anchor, company, customer, gl_account, m.month_start,
           coalesce(sum(net), 0) + coalesce(sum(debit - credit) FILTER (e.month_start < m.month_start), 0) AS opening,
           coalesce(sum(debit) FILTER (e.month_start = m.month_start), 0) AS debit,
           coalesce(sum(credit) FILTER (e.month_start = m.month_start), 0) AS credit,
           bool_or(e.month_start = m.month_start) AS is_active
    FROM entries e
    JOIN ${calendar_months} m ON m.month_start BETWEEN e.month_start AND DATE '2024-03-01'
    GROUP BY ALL
)
SELECT anchor, is_active, company, customer, gl_account,
       greatest(opening, 0) AS opening_debit, greatest(-opening, 0) AS opening_credit, debit, credit,
       greatest(opening + debit - credit, 0) AS closing_debit, greatest(credit - debit - opening, 0) AS closing_credit,
       month_start
FROM balances
