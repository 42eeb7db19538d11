SELECT company, gl_account, month_start, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
       coalesce(line_count, 0) AS line_count
FROM ${trial_cells}
LEFT JOIN ${trial_movements} USING (company, gl_account, month_start)
