SELECT transaction_date, region, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY transaction_date, region
