SELECT file_path, string_split(file_path, '/')[-1] AS file_name FROM workbook_files
