PIVOT (
    SELECT company, date_from AS month_start, fetched_at, is_latest_unbroken, t['LABEL'] AS label,
           try_cast(n['VALUE'] AS DECIMAL(20, 2)) AS amount
    FROM ${readable_records}
    WHERE feed = 'pnl'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company, date_from, fetched_at, label ORDER BY page_id DESC, record_number DESC
    )
)
ON label IN (
    'gross_revenue', 'deductions', 'net_revenue', 'cost_of_sales', 'gross_profit', 'financial_income',
    'financial_expense', 'interest_expense', '   - other_financial_expense' AS other_financial_expense,
    'selling_expense', 'admin_expense', 'operating_profit', 'other_income', 'other_expense', 'other_profit',
    'profit_before_tax', 'current_tax', 'deferred_tax', 'profit_after_tax'
)
USING max(amount)
