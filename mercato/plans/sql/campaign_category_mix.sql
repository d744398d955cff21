SELECT product_category, count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, sum(reach) AS total_reach, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct,
       CAST(round(100.0 * sum(budget) / sum(sum(budget)) OVER (), 2) AS DOUBLE) AS budget_share
FROM camps GROUP BY product_category
