"""The general ledger: trial balance, receivables and payables, statements and audits."""
