SELECT transaction_type, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_amount,
       CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS DOUBLE) AS pct_of_count
FROM tx GROUP BY transaction_type
