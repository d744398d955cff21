, t AS (
    SELECT target_audience, count(*) AS campaign_count, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa, avg(conversion_rate) AS rate
    FROM camps GROUP BY target_audience)
SELECT target_audience, campaign_count, avg_conversion_pct, avg_cpa,
       CASE WHEN rate > 0.08 THEN 'top' WHEN rate > 0.06 THEN 'high' ELSE 'standard' END AS priority
FROM t
