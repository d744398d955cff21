, m AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
    FROM sales GROUP BY 1),
g AS (SELECT month_start, revenue, lag(revenue) OVER (ORDER BY month_start) AS prev_revenue FROM m)
SELECT month_start, revenue, prev_revenue,
       CAST(round(100.0 * (revenue - prev_revenue) / nullif(prev_revenue, 0), 2) AS DOUBLE) AS growth_pct,
       'revenue drop' AS alert
FROM g WHERE round(100.0 * (revenue - prev_revenue) / nullif(prev_revenue, 0), 2) < -10
