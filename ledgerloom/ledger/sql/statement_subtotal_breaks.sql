SELECT *, reported - recomputed AS difference
FROM (
    SELECT company, month_start,
           unnest(['net_revenue', 'gross_profit', 'financial_expense', 'operating_profit', 'other_profit',
                   'profit_before_tax', 'profit_after_tax']) AS subtotal,
           unnest([net_revenue, gross_profit, financial_expense, operating_profit, other_profit,
                   profit_before_tax, profit_after_tax]) AS reported,
           unnest([gross_revenue - deductions, net_revenue - cost_of_sales, interest_expense + other_financial_expense,
                   gross_profit + financial_income - financial_expense - selling_expense - admin_expense,
                   other_income - other_expense, operating_profit + other_profit,
                   profit_before_tax - current_tax - deferred_tax]) AS recomputed
    FROM (
        SELECT company, month_start,
               coalesce(COLUMNS(* EXCLUDE (company, month_start, fetched_at, is_latest_unbroken)), 0)
        FROM ${statement_versions}
        WHERE is_latest_unbroken AND day(month_start) = 1
          AND month_start BETWEEN DATE '2022-01-01' AND DATE '2024-02-01'
          AND company IN ('1000', '1100', '2000', '3000', '4000', '5000', '6000')
    )
)
WHERE reported <> recomputed
