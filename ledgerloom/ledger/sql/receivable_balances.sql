SELECT * EXCLUDE (anchor, is_active) FROM ${receivables_by_anchor} WHERE anchor = DATE '2024-01-01'
