SELECT *,
       CASE WHEN quantity_2022 > 0 AND quantity_2023 > 0
            THEN (quantity_2023 - quantity_2022) * (revenue_2022::DOUBLE / quantity_2022)
            ELSE (revenue_2023 - revenue_2022)::DOUBLE END AS volume_effect,
       CASE WHEN quantity_2022 > 0 AND quantity_2023 > 0
            THEN (revenue_2023::DOUBLE / quantity_2023 - revenue_2022::DOUBLE / quantity_2022) * quantity_2023
            ELSE 0 END AS price_effect
FROM (
    SELECT segment, material,
           coalesce(sum(quantity) FILTER (sales_year = 2022), 0) AS quantity_2022,
           coalesce(sum(quantity) FILTER (sales_year = 2023), 0) AS quantity_2023,
           coalesce(sum(revenue) FILTER (sales_year = 2022), 0) AS revenue_2022,
           coalesce(sum(revenue) FILTER (sales_year = 2023), 0) AS revenue_2023
    FROM ${mart_revenue}
    WHERE sales_year IN (2022, 2023) AND material IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
