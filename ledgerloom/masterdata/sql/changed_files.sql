SELECT file_path, file_name, feed_kind, modified_at, last_mark
FROM workbook_files
JOIN ${latest_mark} USING (file_path)
JOIN ${path_basename} USING (file_path)
WHERE is_changed
