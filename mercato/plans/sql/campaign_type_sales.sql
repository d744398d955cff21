SELECT campaign_type, count(DISTINCT campaign_id) AS distinct_campaigns, count(*) AS sales_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket,
       CAST((2 * CAST(sum(campaign_budget) * 100 AS HUGEINT) + count(campaign_budget)) // nullif(2 * count(campaign_budget), 0) AS DOUBLE) / 100 AS avg_campaign_budget
FROM sc WHERE campaign_id IS NOT NULL GROUP BY campaign_type
