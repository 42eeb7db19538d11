SELECT 'gl' AS feed, upper(column_name) AS field_name, column_type FROM (DESCRIBE gl_lines)
UNION ALL
SELECT unnest(['billing', 'billing_range']), upper(column_name), column_type FROM (DESCRIBE billing_lines)
UNION ALL
VALUES ('pnl', 'LABEL', 'VARCHAR'), ('pnl', 'VALUE', 'DECIMAL(20,2)')
