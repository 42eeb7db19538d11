-- One row per field of a record, with its text and what that text reads as.
SELECT *,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d|\d{8}') AND text NOT LIKE '0000%'
            THEN try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE END AS day,
       CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?') OR kind = 'DOUBLE' THEN text END AS number
FROM (
    SELECT page_id, record_number, feed, date_from,
           unnest(json_keys(record)) AS field_name,
           unnest(json_extract_string(record, '$.*')) AS text,
           unnest(json_type(record, '$.*')) AS kind
    FROM ${page_records}
)
