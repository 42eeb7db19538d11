WITH RECURSIVE links AS (
    SELECT DISTINCT company,
           unnest([document_number, reversed_with]) AS a, unnest([reversed_with, document_number]) AS b
    FROM gl_lines
    WHERE company IS NOT NULL AND document_number <> '' AND reversed_with <> ''
),
reach (company, document_number, other) AS (
    SELECT DISTINCT company, a, a FROM links
    UNION
    SELECT reach.company, document_number, b FROM reach JOIN links ON links.company = reach.company AND a = other
),
members AS (SELECT company, document_number, min(other) AS chain_id, count(*) AS chain_size FROM reach GROUP BY ALL),
account_nets AS (
    SELECT company, chain_id, gl_account, sum(amount) AS net
    FROM members JOIN gl_lines USING (company, document_number)
    GROUP BY ALL
)
SELECT company, document_number, chain_id, chain_size, coalesce(sum(abs(net)), 0) AS residual
FROM members LEFT JOIN account_nets USING (company, chain_id)
GROUP BY ALL
