, m AS (
    SELECT transaction_month AS month, strftime(make_date(2000, transaction_month, 1), '%B') AS month_name,
           CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
    FROM sales GROUP BY transaction_month),
s AS (SELECT *, avg(revenue) OVER () AS mu, stddev_samp(revenue) OVER () AS sd FROM m)
SELECT month, month_name, revenue,
       CAST((2 * CAST(sum(revenue) OVER () * 100 AS HUGEINT) + count(*) OVER ()) // (2 * count(*) OVER ()) AS DOUBLE) / 100 AS mean_revenue,
       CASE WHEN sd IS NULL THEN 'normal' WHEN revenue > mu + sd THEN 'peak' WHEN revenue < mu - sd THEN 'trough'
            ELSE 'normal' END AS season,
       CAST(round(100.0 * (revenue - mu) / nullif(mu, 0), 2) AS DOUBLE) AS gap_pct
FROM s
