-- Identical lines may swap numbers, which changes no result.
SELECT row_number() OVER (ORDER BY l) AS line_id, * FROM billing_lines l
