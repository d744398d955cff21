SELECT product_category, count(*) AS promotion_count,
       CAST((2 * CAST(sum(discount_percentage) * 10000 AS HUGEINT) + count(discount_percentage)) // nullif(2 * count(discount_percentage), 0) AS DOUBLE) / 100 AS avg_discount_pct,
       CAST((2 * CAST(sum(promotion_duration_days) AS HUGEINT) + count(promotion_duration_days)) // nullif(2 * count(promotion_duration_days), 0) AS DOUBLE) AS avg_duration_days
FROM promos GROUP BY product_category
