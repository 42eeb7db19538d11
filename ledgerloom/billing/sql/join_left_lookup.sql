SELECT material, billing_doc, billing_date, customer, material_description
FROM billing_lines
LEFT JOIN materials USING (material)
