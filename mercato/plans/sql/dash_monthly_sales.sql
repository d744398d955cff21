SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS sales_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // nullif(2 * count(amount), 0) AS DOUBLE) / 100 AS avg_basket
FROM sales WHERE transaction_date >= DATE '2025-01-01' GROUP BY 1
