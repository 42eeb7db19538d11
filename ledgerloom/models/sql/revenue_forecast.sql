SELECT company, channel, division, segment, (DATE '2022-01-01' + to_months(ahead))::DATE AS month_start,
       slope AS monthly_trend, greatest(intercept + slope * ahead, 0) AS forecast
FROM (
    SELECT *, unnest(range(26, 36))::INTEGER AS ahead
    FROM (
        SELECT company, channel, division, segment, regr_slope(revenue, number) AS slope,
               regr_intercept(revenue, number) AS intercept
        FROM (
            SELECT company, channel, division, segment, number,
                   coalesce(sum(revenue) FILTER (datediff('month', DATE '2022-01-01', month_start) = number), 0)
                       AS revenue
            FROM (SELECT *, unnest(range(25)) AS number FROM ${mart_revenue})
            GROUP BY ALL
        )
        GROUP BY ALL
    )
)
