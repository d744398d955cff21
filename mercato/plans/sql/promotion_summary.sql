SELECT (SELECT count(*) FROM promos) AS total_promotions,
       (SELECT CAST((2 * CAST(sum(discount_percentage) * 10000 AS HUGEINT) + count(discount_percentage)) // nullif(2 * count(discount_percentage), 0) AS DOUBLE) / 100 FROM promos) AS avg_discount_pct,
       (SELECT count(*) FROM sp WHERE promotion_status = 'With Promotion') AS promoted_sales,
       (SELECT CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 FROM sp WHERE promotion_status = 'With Promotion') AS basket_with,
       (SELECT CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 FROM sp WHERE promotion_status = 'Without Promotion') AS basket_without
