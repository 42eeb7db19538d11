SELECT file_path, mark FROM (SELECT file_path, unnest(load_marks) AS mark FROM workbook_files) WHERE mark IS NOT NULL
UNION
SELECT file_path, TIMESTAMP '1970-01-01' FROM workbook_files
