, t AS (
    SELECT target_audience, count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget,
           CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa, sum(reach * conversion_rate) AS conv
    FROM camps GROUP BY target_audience)
SELECT target_audience, campaign_count, total_budget, avg_conversion_pct, avg_cpa,
       CAST(round(conv, 0) AS DOUBLE) AS conversions,
       CASE WHEN avg_conversion_pct >= 8.5 THEN 'top' WHEN avg_conversion_pct >= 7.5 THEN 'high' ELSE 'standard' END AS priority
FROM t
