, bt AS (SELECT campaign_type AS name, avg(conversion_rate) AS m FROM camps WHERE campaign_type IS NOT NULL GROUP BY 1),
ba AS (SELECT target_audience AS name, avg(conversion_rate) AS m FROM camps WHERE target_audience IS NOT NULL GROUP BY 1)
SELECT count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget,
       (SELECT name FROM bt WHERE m IS NOT NULL ORDER BY m DESC, name ASC LIMIT 1) AS best_type,
       (SELECT name FROM ba WHERE m IS NOT NULL ORDER BY m DESC, name ASC LIMIT 1) AS best_audience,
       CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct,
       CAST(sign(sum(CASE WHEN cost_per_acquisition > 0 THEN cost_per_acquisition END)) * ((2 * abs(CAST(sum(CASE WHEN cost_per_acquisition > 0 THEN cost_per_acquisition END) * 100000000 AS HUGEINT)) + count(CASE WHEN cost_per_acquisition > 0 THEN cost_per_acquisition END) * 1000000) // nullif(2 * count(CASE WHEN cost_per_acquisition > 0 THEN cost_per_acquisition END) * 1000000, 0)) AS DOUBLE) / 100 AS avg_positive_cpa
FROM camps
