SELECT region, entity, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket
FROM sales GROUP BY region, entity
ORDER BY revenue DESC, region ASC NULLS LAST, entity ASC NULLS LAST LIMIT 10
