, r AS (
    SELECT campaign_id, campaign_name, campaign_type, product_category, budget,
           CAST(reach * conversion_rate * 100 AS DOUBLE) AS est_revenue,
           CAST(round(100.0 * (reach * conversion_rate * 100 - budget) / nullif(budget, 0), 2) AS DOUBLE) AS roi_pct
    FROM camps WHERE reach > 0 AND conversion_rate > 0)
SELECT *, CASE WHEN roi_pct > 50 THEN 'excellent' WHEN roi_pct > 0 THEN 'positive' WHEN roi_pct > -25 THEN 'marginal'
               ELSE 'negative' END AS roi_class
FROM r ORDER BY roi_pct DESC NULLS FIRST, campaign_id ASC LIMIT 25
