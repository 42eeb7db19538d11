SELECT sales_year, (3 - bit_count(grouping(bu, region, area)))::INTEGER AS depth, bu, region, area,
       sum(revenue) AS revenue, count(*) AS line_count, count(DISTINCT customer) AS customer_count,
       count(DISTINCT billing_doc) AS document_count
FROM ${mart_revenue}
GROUP BY sales_year, ROLLUP (bu, region, area)
