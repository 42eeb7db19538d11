SELECT * REPLACE (new_company AS company, new_channel AS channel, new_division AS division)
FROM ${classified_lines}
WHERE new_company IS NOT NULL
