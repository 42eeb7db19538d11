SELECT feed, field_name, column_type IS NOT NULL AS is_declared, count(*) AS present_count,
       count(*) FILTER (text IS NULL OR text = '') AS blank_count,
       any_value(record_count) - count(*) AS absent_count,
       min(date_from) FILTER (text <> '') AS first_day, max(date_from) FILTER (text <> '') AS last_day
FROM ${record_fields}
JOIN (SELECT feed, count(*) AS record_count FROM ${page_records} GROUP BY feed) USING (feed)
LEFT JOIN ${declared_fields} USING (feed, field_name)
GROUP BY ALL
