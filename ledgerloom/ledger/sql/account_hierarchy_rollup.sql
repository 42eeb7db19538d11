WITH RECURSIVE accounts AS (SELECT * FROM ${listed_accounts}),
covers (ancestor, member) AS (
    SELECT gl_account, gl_account FROM accounts
    UNION
    SELECT ancestor, gl_account FROM covers JOIN accounts ON parent_account = member
)
SELECT company, ancestor AS gl_account, month_start, account_name, sum(debit) AS debit, sum(credit) AS credit,
       count(DISTINCT member) AS account_count
FROM ${postings} p
JOIN covers ON member = p.gl_account
JOIN accounts a ON a.gl_account = ancestor
WHERE posting_date IS NOT NULL AND reversed_with IS NULL
GROUP BY ALL
