, t AS (
    SELECT target_audience, count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, sum(reach) AS total_reach, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa, sum(reach * conversion_rate) AS conv, avg(conversion_rate) AS rate
    FROM camps GROUP BY target_audience)
SELECT target_audience, campaign_count, total_budget, total_reach, avg_conversion_pct, avg_cpa,
       CAST(round(conv, 0) AS DOUBLE) AS conversions,
       CAST(round(total_budget / nullif(conv, 0), 2) AS DOUBLE) AS blended_cpa,
       CASE WHEN rate > 0.08 THEN 'premium' WHEN rate > 0.06 THEN 'good' ELSE 'standard' END AS grade
FROM t
