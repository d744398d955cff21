, r AS (
    SELECT region, count(DISTINCT CASE WHEN promotion_status = 'With Promotion' THEN promotion_id END) AS promotions_run,
           CAST(coalesce(sum(CASE WHEN promotion_status = 'With Promotion' THEN amount END), 0) AS DECIMAL(22,2)) AS revenue_with,
           CAST(coalesce(sum(CASE WHEN promotion_status = 'Without Promotion' THEN amount END), 0) AS DECIMAL(22,2)) AS revenue_without
    FROM sp GROUP BY region)
SELECT region, promotions_run, revenue_with, revenue_without,
       CAST(round(100.0 * revenue_with / nullif(revenue_with + revenue_without, 0), 2) AS DOUBLE) AS promoted_pct,
       CAST(round(100.0 * (revenue_with - revenue_without) / nullif(revenue_without, 0), 2) AS DOUBLE) AS lift_pct
FROM r
