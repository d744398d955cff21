SELECT campaign_status, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket,
       CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS DOUBLE) AS count_share,
       CAST(round(100.0 * sum(amount) / sum(sum(amount)) OVER (), 2) AS DOUBLE) AS revenue_share
FROM sc GROUP BY campaign_status
