SELECT gl_account, account_name, parent_account
FROM gl_accounts
WHERE gl_account IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY gl_account)
