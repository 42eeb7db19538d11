SELECT *
FROM sales_targets
WHERE year(period_date) IN (2023, 2024)
  AND EXISTS (
      FROM workbook_files
      WHERE feed_kind = 'targets' AND scope_owner = company
        AND (scope_channel IS NULL OR scope_channel = channel) AND (scope_division IS NULL OR scope_division = division)
  )
