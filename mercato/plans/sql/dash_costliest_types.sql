, t AS (SELECT campaign_type, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa FROM camps GROUP BY campaign_type)
SELECT campaign_type, avg_cpa, avg_conversion_pct, 'high cost' AS label FROM t WHERE avg_cpa IS NOT NULL
ORDER BY avg_cpa DESC, campaign_type ASC NULLS LAST LIMIT 5
