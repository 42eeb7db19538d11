SELECT billing_doc, billing_date, customer, material, new_company, new_channel, new_division, segment
FROM ${segmented_lines}
