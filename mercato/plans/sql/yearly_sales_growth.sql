, y AS (
    SELECT transaction_year AS year, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
           CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket
    FROM sales GROUP BY transaction_year)
SELECT year, sales_count, revenue, avg_basket, lag(revenue) OVER (ORDER BY year) AS prev_revenue,
       CAST(round(100.0 * (revenue - lag(revenue) OVER (ORDER BY year)) / nullif(lag(revenue) OVER (ORDER BY year), 0), 2) AS DOUBLE) AS growth_pct
FROM y
