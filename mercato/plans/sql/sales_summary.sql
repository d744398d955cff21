, r AS (SELECT region, sum(amount) AS rev FROM sales GROUP BY region),
d AS (SELECT transaction_date, sum(amount) AS rev FROM sales GROUP BY transaction_date)
SELECT (SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM sales) AS total_revenue,
       (SELECT count(*) FROM sales) AS sales_count,
       (SELECT region FROM r ORDER BY rev DESC, region ASC NULLS LAST LIMIT 1) AS best_region,
       (SELECT strftime(transaction_date, '%B') FROM d ORDER BY rev DESC, transaction_date ASC LIMIT 1) AS best_day_month
