, r AS (
    SELECT region,
           CAST(coalesce(sum(CASE WHEN promotion_status = 'With Promotion' THEN amount END), 0) AS DECIMAL(22,2)) AS revenue_with,
           CAST(coalesce(sum(CASE WHEN promotion_status = 'Without Promotion' THEN amount END), 0) AS DECIMAL(22,2)) AS revenue_without
    FROM sp GROUP BY region),
t AS (SELECT *, CAST(revenue_with + revenue_without AS DECIMAL(22,2)) AS total_revenue,
             CAST(round(100.0 * revenue_with / nullif(revenue_with + revenue_without, 0), 2) AS DOUBLE) AS promoted_pct FROM r)
SELECT *, CASE WHEN promoted_pct > 40 THEN 'very sensitive' WHEN promoted_pct > 30 THEN 'sensitive' ELSE 'average' END AS sensitivity
FROM t
