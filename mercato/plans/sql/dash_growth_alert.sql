, y AS (SELECT transaction_year AS year, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM sales GROUP BY 1),
g AS (SELECT year, revenue, lag(revenue) OVER (ORDER BY year) AS prev_revenue FROM y),
h AS (SELECT *, CAST(round(100.0 * (revenue - prev_revenue) / nullif(prev_revenue, 0), 2) AS DOUBLE) AS growth_pct FROM g)
SELECT year, revenue, prev_revenue, growth_pct,
       coalesce((SELECT growth_pct FROM h ORDER BY year DESC LIMIT 1) < 0, false) AS alert
FROM h ORDER BY year DESC LIMIT 5
