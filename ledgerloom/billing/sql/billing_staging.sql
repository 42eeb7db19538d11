SELECT * EXCLUDE (line_id, reject_reason) FROM ${classified_lines} WHERE billing_date >= DATE '2023-01-01'
