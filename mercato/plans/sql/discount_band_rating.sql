, b AS (SELECT CASE WHEN discount_percentage < 0.10 THEN '0-10%' WHEN discount_percentage < 0.15 THEN '10-15%' WHEN discount_percentage < 0.20 THEN '15-20%' ELSE '20%+' END AS discount_band, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS sales_count
          FROM sp WHERE promotion_status = 'With Promotion' GROUP BY 1)
SELECT discount_band, revenue, sales_count, CAST(round(revenue / sales_count, 2) AS DOUBLE) AS revenue_per_sale,
       CASE discount_band WHEN '0-10%' THEN 'excellent' WHEN '10-15%' THEN 'optimal' WHEN '15-20%' THEN 'good' ELSE 'marginal' END AS rating
FROM b
