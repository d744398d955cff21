SELECT target_audience, product_category, count(*) AS campaign_count,
       CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct
FROM camps GROUP BY target_audience, product_category HAVING count(*) >= 2
