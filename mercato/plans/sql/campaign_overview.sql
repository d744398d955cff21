SELECT count(*) AS campaign_count, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget, sum(reach) AS total_reach, count(DISTINCT product_category) AS distinct_categories,
       count(DISTINCT campaign_type) AS distinct_types, count(DISTINCT target_audience) AS distinct_audiences,
       count(DISTINCT region) AS distinct_regions, CAST((2 * CAST(sum(conversion_rate) * 10000 AS HUGEINT) + count(conversion_rate)) // nullif(2 * count(conversion_rate), 0) AS DOUBLE) / 100 AS avg_conversion_pct, CAST(sign(sum(cost_per_acquisition)) * ((2 * abs(CAST(sum(cost_per_acquisition) * 100000000 AS HUGEINT)) + count(cost_per_acquisition) * 1000000) // nullif(2 * count(cost_per_acquisition) * 1000000, 0)) AS DOUBLE) / 100 AS avg_cpa,
       min(start_date) AS first_start, max(end_date) AS last_end
FROM camps
