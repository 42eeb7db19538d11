SELECT *, coalesce(amount_before_discount, 0) - coalesce(discount, 0) AS revenue,
       year(billing_date)::INTEGER AS sales_year, date_trunc('month', billing_date)::DATE AS month_start
FROM ${billing_mart}
