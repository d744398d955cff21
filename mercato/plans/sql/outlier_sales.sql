, st AS (SELECT avg(amount) AS m, stddev_samp(amount) AS s FROM sales)
SELECT transaction_id, transaction_date, region, entity, amount, payment_method,
       CAST(round((amount - m) / nullif(s, 0), 2) AS DOUBLE) AS z_score
FROM sales, st WHERE amount > m + 3 * s
ORDER BY amount DESC, transaction_id ASC LIMIT 20
