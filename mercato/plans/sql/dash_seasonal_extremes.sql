, m AS (
    SELECT transaction_month AS month, strftime(make_date(2000, transaction_month, 1), '%B') AS month_name,
           CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM sales GROUP BY transaction_month)
SELECT month, month_name, revenue,
       row_number() OVER (ORDER BY revenue DESC, month ASC) = 1 AS is_highest,
       row_number() OVER (ORDER BY revenue ASC, month ASC) = 1 AS is_lowest
FROM m
