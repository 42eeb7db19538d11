SELECT billing_doc, billing_date, customer, material, uom, quantity,
       CASE WHEN new_division = '02' AND uom IN ('M', 'm') THEN weight ELSE quantity END AS reported_quantity
FROM ${classified_lines}
