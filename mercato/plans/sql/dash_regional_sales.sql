SELECT region, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS sales_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_sale
FROM sales GROUP BY region
