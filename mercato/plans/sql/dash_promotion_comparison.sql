, c AS (
    SELECT promotion_status, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket,
           CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS DOUBLE) AS count_share,
           CAST(round(100.0 * sum(amount) / sum(sum(amount)) OVER (), 2) AS DOUBLE) AS revenue_share
    FROM sp GROUP BY promotion_status),
b AS (SELECT max(CASE WHEN promotion_status = 'With Promotion' THEN avg_basket END) AS bw,
             max(CASE WHEN promotion_status = 'Without Promotion' THEN avg_basket END) AS bwo FROM c)
SELECT c.*, CAST(round(100.0 * (CAST(bw AS DECIMAL(20,2)) - CAST(bwo AS DECIMAL(20,2))) / nullif(CAST(bwo AS DECIMAL(20,2)), 0), 2) AS DOUBLE) AS lift_pct
FROM c, b
