SELECT campaign_id, campaign_name, campaign_type, product_category, target_audience, region, budget, reach,
       CAST(round(conversion_rate * 100, 2) AS DOUBLE) AS conversion_pct,
       CAST(round(reach * conversion_rate, 0) AS DOUBLE) AS est_conversions,
       CAST(round(cost_per_acquisition, 2) AS DOUBLE) AS cpa
FROM camps WHERE reach > 0 AND conversion_rate > 0
ORDER BY conversion_rate DESC, cost_per_acquisition ASC NULLS LAST, campaign_id ASC LIMIT 15
