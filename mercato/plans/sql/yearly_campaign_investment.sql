, y AS (
    SELECT CAST(year(start_date) AS INTEGER) AS year, count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, sum(reach) AS total_reach, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct FROM camps GROUP BY 1)
SELECT year, campaign_count, total_budget, total_reach, avg_conversion_pct,
       CAST((2 * CAST(total_budget * 100 AS HUGEINT) + campaign_count) // (2 * campaign_count) AS DOUBLE) / 100 AS budget_per_campaign,
       lag(total_budget) OVER (ORDER BY year) AS prev_budget,
       CAST(round(100.0 * (total_budget - lag(total_budget) OVER (ORDER BY year))
             / nullif(lag(total_budget) OVER (ORDER BY year), 0), 2) AS DOUBLE) AS growth_pct
FROM y
