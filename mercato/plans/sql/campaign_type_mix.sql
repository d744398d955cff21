SELECT campaign_type, count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, sum(reach) AS total_reach, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa,
       CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS DOUBLE) AS count_share,
       CAST(round(100.0 * sum(budget) / sum(sum(budget)) OVER (), 2) AS DOUBLE) AS budget_share
FROM camps GROUP BY campaign_type
