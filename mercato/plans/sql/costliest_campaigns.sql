SELECT campaign_id, campaign_name, campaign_type, product_category, budget,
       CAST(round(conversion_rate * 100, 2) AS DOUBLE) AS conversion_pct,
       CAST(round(cost_per_acquisition, 2) AS DOUBLE) AS cpa, 'to optimise' AS status
FROM camps WHERE cost_per_acquisition IS NOT NULL AND budget > 300000
ORDER BY cost_per_acquisition DESC, campaign_id ASC LIMIT 10
