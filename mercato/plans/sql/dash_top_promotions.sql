, a AS (SELECT promotion_id, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket FROM sp WHERE promotion_id IS NOT NULL GROUP BY promotion_id)
SELECT p.promotion_id, p.product_category, p.promotion_type, p.region,
       CAST(round(p.discount_percentage * 100, 2) AS DOUBLE) AS discount_pct, a.sales_count, a.revenue, a.avg_basket
FROM promos p JOIN a USING (promotion_id)
ORDER BY a.revenue DESC, p.promotion_id ASC LIMIT 10
