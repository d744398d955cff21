, r AS (
    SELECT region, transaction_year AS year, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
    FROM sales WHERE transaction_year >= 2023 GROUP BY 1, 2)
SELECT region, year, sales_count, revenue, lag(revenue) OVER (PARTITION BY region ORDER BY year) AS prev_revenue,
       CAST(round(100.0 * (revenue - lag(revenue) OVER (PARTITION BY region ORDER BY year))
             / nullif(lag(revenue) OVER (PARTITION BY region ORDER BY year), 0), 2) AS DOUBLE) AS growth_pct
FROM r
