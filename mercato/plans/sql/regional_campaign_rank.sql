, r AS (SELECT region, count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, sum(reach) AS total_reach, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, sum(reach * conversion_rate) AS conv FROM camps GROUP BY region)
SELECT region, campaign_count, total_budget, total_reach, avg_conversion_pct,
       CAST(round(conv, 0) AS DOUBLE) AS conversions,
       CAST(round(total_budget / nullif(conv, 0), 2) AS DOUBLE) AS blended_cpa,
       CAST(rank() OVER (ORDER BY conv DESC NULLS LAST) AS INTEGER) AS conversion_rank
FROM r
