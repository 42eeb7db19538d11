SELECT billing_doc, billing_date, customer, material, channel,
       CASE channel WHEN '01' THEN 'Dealer' WHEN '02' THEN 'Key account' WHEN '03' THEN 'Service'
                    WHEN '04' THEN 'Export' WHEN '05' THEN 'Internal' ELSE 'Other' END AS channel_name
FROM billing_lines
