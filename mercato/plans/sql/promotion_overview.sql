SELECT count(*) AS promotion_count, count(DISTINCT product_category) AS distinct_categories,
       count(DISTINCT region) AS distinct_regions, count(DISTINCT promotion_type) AS distinct_types,
       CAST((2 * CAST(sum(discount_percentage) * 10000 AS HUGEINT) + count(discount_percentage)) // nullif(2 * count(discount_percentage), 0) AS DOUBLE) / 100 AS avg_discount_pct,
       CAST(min(discount_percentage) * 100 AS DOUBLE) AS min_discount_pct,
       CAST(max(discount_percentage) * 100 AS DOUBLE) AS max_discount_pct,
       CAST((2 * CAST(sum(promotion_duration_days) AS HUGEINT) + count(promotion_duration_days)) // nullif(2 * count(promotion_duration_days), 0) AS DOUBLE) AS avg_duration_days,
       min(start_date) AS first_start, max(end_date) AS last_end
FROM promos
