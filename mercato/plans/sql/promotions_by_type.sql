SELECT promotion_type, count(*) AS promotion_count,
       CAST((2 * CAST(sum(discount_percentage) * 10000 AS HUGEINT) + count(discount_percentage)) // nullif(2 * count(discount_percentage), 0) AS DOUBLE) / 100 AS avg_discount_pct,
       count(DISTINCT product_category) AS distinct_categories
FROM promos GROUP BY promotion_type
