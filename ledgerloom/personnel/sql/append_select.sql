SELECT *, date_trunc('month', month_start)::DATE AS report_month FROM ${sum_by_keys}
