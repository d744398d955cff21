, m AS (SELECT avg(CASE WHEN promotion_status = 'With Promotion' THEN CAST(amount AS DOUBLE) END) AS avg_with,
                 avg(CASE WHEN promotion_status = 'Without Promotion' THEN CAST(amount AS DOUBLE) END) AS avg_without FROM sp)
SELECT avg_with, avg_without, CAST(round(100.0 * (avg_with - avg_without) / nullif(avg_without, 0), 2) AS DOUBLE) AS lift_pct FROM m
