SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(quarter(start_date) AS INTEGER) AS quarter,
       count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, sum(reach) AS total_reach, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct
FROM camps WHERE year(start_date) >= 2023 GROUP BY 1, 2
