WITH lines (line_name, prefix, sign) AS (
    VALUES ('gross_revenue', '511', -1), ('financial_income', '515', -1), ('deductions', '521', 1),
           ('cost_of_sales', '632', 1), ('financial_expense', '635', 1), ('selling_expense', '641', 1),
           ('admin_expense', '642', 1), ('other_income', '711', -1), ('other_expense', '811', 1),
           ('profit_tax', '821', 1)
), stated AS (
    SELECT company, month_start, if(name IN ('current_tax', 'deferred_tax'), 'profit_tax', name) AS line_name,
           sum(amount) AS stated_amount
    FROM (SELECT * EXCLUDE (fetched_at, is_latest_unbroken) FROM ${statement_versions} WHERE is_latest_unbroken)
    UNPIVOT (amount FOR name IN (COLUMNS(* EXCLUDE (company, month_start))))
    GROUP BY ALL
), posted AS (
    SELECT company, date_trunc('month', posting_date)::DATE AS month_start, gl_account[:3] AS prefix, sum(amount) AS net
    FROM gl_lines
    WHERE reversed_with IS NULL
    GROUP BY ALL
)
SELECT company, month_start, line_name, stated_amount, coalesce(if(sign < 0, -net, net), 0) AS ledger_amount,
       stated_amount - ledger_amount AS difference,
       CASE WHEN stated_amount IS NULL THEN 'not_stated' WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS outcome
FROM (SELECT * FROM (SELECT DISTINCT company FROM ${pnl_statement}), ${calendar_months}, lines)
LEFT JOIN stated USING (company, month_start, line_name)
LEFT JOIN posted USING (company, month_start, prefix)
WHERE month_start <= DATE '2024-02-01'
