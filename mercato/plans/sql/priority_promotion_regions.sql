SELECT region, count(DISTINCT promotion_id) AS promotions_run, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket
FROM sp WHERE promotion_status = 'With Promotion' GROUP BY region HAVING count(DISTINCT promotion_id) >= 3
ORDER BY revenue DESC, region ASC NULLS LAST LIMIT 10
