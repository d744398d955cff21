SELECT payment_method, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       100.0 * CAST(sum(amount) AS DOUBLE) / CAST(sum(sum(amount)) OVER () AS DOUBLE) AS revenue_pct
FROM sales GROUP BY payment_method
