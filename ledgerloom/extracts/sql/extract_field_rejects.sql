SELECT page_id, record_number, field_name, feed, text AS raw_text,
       CASE column_type WHEN 'DATE' THEN 'bad_date' ELSE 'bad_number' END AS reject_reason
FROM ${record_fields}
JOIN ${declared_fields} USING (feed, field_name)
WHERE feed <> 'pnl' AND text <> ''
  AND CASE column_type
          WHEN 'DATE' THEN day IS NULL AND text NOT IN ('0000-00-00', '00000000')
          WHEN 'DECIMAL(20,2)' THEN try_cast(number AS DECIMAL(20, 2)) IS NULL
          WHEN 'DECIMAL(18,6)' THEN try_cast(number AS DECIMAL(18, 6)) IS NULL
      END
