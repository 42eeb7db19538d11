-- Pages with their array of records, which is null for a broken page.
-- Fractions are quoted first, since the JSON reader would round them to doubles.
SELECT * EXCLUDE (payload, document, path),
       CASE WHEN json_type(document, path) = 'ARRAY'
            THEN list_filter(json_extract(document, path)::JSON[], lambda r: json_type(r) = 'OBJECT') END AS records
FROM (
    SELECT *,
           CASE WHEN json_valid(payload)
                THEN regexp_replace(payload, '([A-Z]":\s*)(-?\d+\.\d+)([,}])', '\1"\2"\3', 'g') END AS document,
           CASE feed WHEN 'gl' THEN '$.ERP_DATA.DATA' ELSE '$.DATA' END AS path
    FROM erp_pages
    WHERE feed IN ('gl', 'billing', 'billing_range', 'pnl')
)
