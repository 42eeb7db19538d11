-- Records with one map per type from field name to value: t for text, d for dates and n for numbers.
SELECT * EXCLUDE (record)
FROM ${page_records}
LEFT JOIN (
    SELECT page_id, record_number,
           map_from_entries(list((field_name, nullif(text, '')))) AS t,
           map_from_entries(list((field_name, day))) AS d,
           map_from_entries(list((field_name, number))) AS n
    FROM ${record_fields}
    GROUP BY ALL
) USING (page_id, record_number)
