SELECT count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket, count(DISTINCT region) AS distinct_regions,
       count(DISTINCT entity) AS distinct_customers, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM sales
