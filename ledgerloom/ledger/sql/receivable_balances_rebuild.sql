SELECT * EXCLUDE (anchor, is_active) FROM ${receivables_by_anchor} WHERE anchor = DATE '2021-12-01'
