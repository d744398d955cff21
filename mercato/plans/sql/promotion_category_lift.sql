, span AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM sales),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
grid AS (
    SELECT r.region, d.day, date_trunc('month', d.day) AS month,
           EXISTS (SELECT 1 FROM promos p WHERE p.region = r.region AND d.day BETWEEN p.start_date AND p.end_date) AS promoted
    FROM (SELECT DISTINCT region FROM promos WHERE region IS NOT NULL) r, days d
),
sold AS (
    SELECT g.*, coalesce(s.n, 0) AS n, coalesce(s.amount, 0) AS amount
    FROM grid g LEFT JOIN (SELECT region, transaction_date AS day, count(*) AS n, sum(amount) AS amount FROM sales GROUP BY ALL) s
      ON s.region = g.region AND s.day = g.day
),
base AS (SELECT region, month, avg(n) AS n, avg(CAST(amount AS DOUBLE)) AS amount FROM sold WHERE NOT promoted GROUP BY ALL),
cat AS (SELECT DISTINCT p.product_category, s.region, s.day, s.month, s.n, s.amount
        FROM promos p JOIN sold s ON s.region = p.region AND s.day BETWEEN p.start_date AND p.end_date WHERE p.product_category IS NOT NULL),
out AS (
    SELECT product_category, count(b.n) AS promoted_days, count(*) - count(b.n) AS unmatched_days,
           CAST(coalesce(sum(c.n) FILTER (b.n IS NOT NULL), 0) AS BIGINT) AS sales_count,
           coalesce(sum(c.amount) FILTER (b.n IS NOT NULL), 0) AS revenue,
           coalesce(sum(b.n), 0) AS expected_sales, coalesce(sum(b.amount), 0) AS expected_revenue
    FROM cat c LEFT JOIN base b USING (region, month) GROUP BY product_category
)
SELECT *, 100 * (sales_count - expected_sales) / nullif(expected_sales, 0) AS sales_lift_pct,
       100 * (CAST(revenue AS DOUBLE) - expected_revenue) / nullif(expected_revenue, 0) AS revenue_lift_pct
FROM out
