, r AS (SELECT region, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS sales_count FROM sales GROUP BY region),
t AS (SELECT 'top' AS tag, region, revenue, sales_count FROM r ORDER BY revenue DESC, region ASC NULLS LAST LIMIT 5),
b AS (SELECT 'bottom' AS tag, region, revenue, sales_count FROM r ORDER BY revenue ASC, region ASC NULLS LAST LIMIT 5)
SELECT * FROM t UNION ALL SELECT * FROM b
