SELECT file_path, max(mark) AS last_mark, any_value(modified_at) > max(mark) AS is_changed
FROM workbook_files
JOIN ${union_default} USING (file_path)
GROUP BY file_path
