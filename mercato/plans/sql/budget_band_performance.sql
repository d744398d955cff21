SELECT CASE WHEN budget < 200000 THEN 'small' WHEN budget < 400000 THEN 'medium' ELSE 'large' END AS budget_band,
       count(*) AS campaign_count, CAST((2 * CAST(sum(budget) * 100 AS HUGEINT) + count(budget)) // nullif(2 * count(budget), 0) AS DOUBLE) / 100 AS avg_budget, CAST((2 * CAST(sum(reach) AS HUGEINT) + count(reach)) // nullif(2 * count(reach), 0) AS DOUBLE) AS avg_reach, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa
FROM camps GROUP BY 1
