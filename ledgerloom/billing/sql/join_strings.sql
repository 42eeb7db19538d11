SELECT billing_doc, billing_date, customer, material, company || ';' || channel || ';' || division AS sales_area
FROM billing_lines
