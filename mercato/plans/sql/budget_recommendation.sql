, st AS (SELECT avg(conversion_rate) AS r FROM camps),
t AS (SELECT campaign_type, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget,
             CAST(round(100.0 * sum(budget) / sum(sum(budget)) OVER (), 2) AS DOUBLE) AS budget_share,
             CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa, avg(conversion_rate) AS rate
      FROM camps GROUP BY campaign_type)
SELECT campaign_type, total_budget, budget_share, avg_conversion_pct, avg_cpa,
       CASE WHEN rate > 1.2 * r THEN 'raise 20%' WHEN rate < 0.8 * r THEN 'cut 20%' ELSE 'hold' END AS recommendation
FROM t, st
