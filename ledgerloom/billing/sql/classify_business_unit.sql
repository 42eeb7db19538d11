SELECT billing_doc, billing_date, customer, material, company, channel, division, bu, bu_detail, new_company,
       new_channel, new_division, reject_reason
FROM ${classified_lines}
