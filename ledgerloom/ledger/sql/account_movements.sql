SELECT year(month_start)::INTEGER AS posting_year, month(month_start)::INTEGER AS posting_month, company, gl_account,
       debit, credit, company || ';' || gl_account || ';' || strftime(month_start, '%Y%m%d') AS movement_key,
       EXISTS (FROM ${trial_cells} c WHERE c.company = m.company AND c.gl_account = m.gl_account) AS is_listed
FROM ${trial_movements} m
ORDER BY posting_year, posting_month
