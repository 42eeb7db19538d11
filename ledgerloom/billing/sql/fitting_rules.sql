-- Every rule that fits each row of `tested`, which the including query defines.
SELECT line_id, r.*
FROM (
    SELECT line_id, rule_set,
           coalesce(COLUMNS('^(company|channel|division|customer|profit_center|sales_office|material)$'), '')
    FROM tested
) AS l
JOIN billing_rules r ON r.rule_set = l.rule_set
WHERE (companies IS NULL OR list_contains(companies, company))
  AND (channels IS NULL OR list_contains(channels, channel))
  AND (divisions IS NULL OR list_contains(divisions, division))
  AND (customers IS NULL OR list_contains(customers, customer))
  AND (profit_centers IS NULL OR list_contains(profit_centers, profit_center))
  AND (sales_offices IS NULL OR list_contains(sales_offices, sales_office))
  AND (except_company IS NULL OR except_company <> company)
  AND (customer_prefix IS NULL OR starts_with(customer, customer_prefix))
  AND (material_prefix IS NULL OR starts_with(material, material_prefix))
  AND (customer_region IS NULL
       OR EXISTS (FROM customer_master c WHERE c.customer = l.customer AND c.region = customer_region))
