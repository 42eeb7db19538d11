SELECT u.bu, u.division, u.channel, code AS customer, line_count, amount_payable,
       c.bu AS card_bu, c.division AS card_division, c.channel AS card_channel, c.customer AS card_customer
FROM ${unmatched_master_keys} u
JOIN customer_master c
    ON upper(ltrim(trim(c.bu, ' '), '0')) = upper(ltrim(trim(u.bu, ' '), '0'))
   AND upper(ltrim(trim(c.division, ' '), '0')) = upper(ltrim(trim(u.division, ' '), '0'))
   AND upper(ltrim(trim(c.channel, ' '), '0')) = upper(ltrim(trim(u.channel, ' '), '0'))
   AND upper(ltrim(trim(c.customer, ' '), '0')) = upper(ltrim(trim(code, ' '), '0'))
WHERE table_name = 'customer_master'
QUALIFY 1 = row_number() OVER (
    PARTITION BY u.bu, u.division, u.channel, code ORDER BY c.bu, c.division, c.channel, c.customer
)
