, a AS (SELECT promotion_id, count(*) AS n, sum(amount) AS rev FROM sp WHERE promotion_id IS NOT NULL GROUP BY promotion_id)
SELECT p.promotion_id, p.product_category, p.promotion_type, p.region,
       CAST(round(p.discount_percentage * 100, 2) AS DOUBLE) AS discount_pct,
       coalesce(a.n, 0) AS sales_count, CAST(coalesce(a.rev, 0) AS DECIMAL(22,2)) AS revenue
FROM promos p LEFT JOIN a USING (promotion_id)
ORDER BY revenue ASC, p.promotion_id ASC LIMIT 10
