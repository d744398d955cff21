, r AS (
    SELECT region,
           avg(CASE WHEN promotion_status = 'Without Promotion' THEN amount END) AS wo,
           avg(CASE WHEN promotion_status = 'With Promotion' THEN amount END) AS w,
           CAST((2 * CAST(sum(CASE WHEN promotion_status = 'Without Promotion' THEN amount END) * 100 AS HUGEINT) + count(CASE WHEN promotion_status = 'Without Promotion' THEN amount END)) // nullif(2 * count(CASE WHEN promotion_status = 'Without Promotion' THEN amount END), 0) AS DOUBLE) / 100 AS avg_without,
           CAST((2 * CAST(sum(CASE WHEN promotion_status = 'With Promotion' THEN amount END) * 100 AS HUGEINT) + count(CASE WHEN promotion_status = 'With Promotion' THEN amount END)) // nullif(2 * count(CASE WHEN promotion_status = 'With Promotion' THEN amount END), 0) AS DOUBLE) / 100 AS avg_with,
           count(CASE WHEN promotion_status = 'Without Promotion' THEN 1 END) AS count_without,
           count(CASE WHEN promotion_status = 'With Promotion' THEN 1 END) AS count_with
    FROM sp GROUP BY region),
l AS (SELECT *, 100.0 * (w - wo) / nullif(wo, 0) AS lift FROM r)
SELECT region, avg_without, avg_with,
       count_without, count_with, CAST(round(lift, 2) AS DOUBLE) AS lift_pct,
       CASE WHEN lift > 50 THEN 'very sensitive' WHEN lift > 30 THEN 'sensitive' WHEN lift > 10 THEN 'moderate'
            ELSE 'low' END AS sensitivity
FROM l
