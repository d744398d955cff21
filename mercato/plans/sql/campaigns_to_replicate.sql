, st AS (SELECT avg(conversion_rate) AS r,
                   avg(CASE WHEN cost_per_acquisition > 0 THEN cost_per_acquisition END) AS c FROM camps)
SELECT campaign_id, campaign_name, campaign_type, product_category, target_audience, budget,
       CAST(round(conversion_rate * 100, 2) AS DOUBLE) AS conversion_pct,
       CAST(round(cost_per_acquisition, 2) AS DOUBLE) AS cpa
FROM camps, st WHERE conversion_rate > 1.5 * r AND cost_per_acquisition < c
ORDER BY conversion_rate DESC, campaign_id ASC LIMIT 10
