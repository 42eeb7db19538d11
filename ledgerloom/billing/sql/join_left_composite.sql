SELECT bu, division, channel, customer, billing_doc, billing_date, material, customer_name, region, area,
       sales_director, sales_manager, region_head, group_code, area_manager, c.sales_district AS customer_district
FROM ${project_columns}
LEFT JOIN customer_master c USING (bu, division, channel, customer)
