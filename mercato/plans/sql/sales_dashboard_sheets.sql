, s AS (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM sales WHERE transaction_date <= DATE '2025-07-01'),
sheets AS (
    SELECT 'last_12_months' AS sheet, month AS label, amount FROM s WHERE transaction_date >= DATE '2024-07-01'
    UNION ALL SELECT 'last_24_months', month, amount FROM s WHERE transaction_date >= DATE '2023-07-01'
    UNION ALL SELECT 'current_year', month, amount FROM s WHERE transaction_year = 2025
    UNION ALL SELECT 'all_history', month, amount FROM s
    UNION ALL SELECT 'regions', region, amount FROM s
    UNION ALL SELECT 'payment_methods', payment_method, amount FROM s
),
totals AS (SELECT sheet, label, count(*) AS sales_count, sum(amount) AS revenue FROM sheets GROUP BY ALL)
SELECT sheet, CAST(row_number() OVER (PARTITION BY sheet ORDER BY CASE WHEN sheet IN ('regions', 'payment_methods') THEN -revenue END,
           label ASC NULLS LAST) AS INTEGER) AS position, label, sales_count, revenue,
       CAST((2 * CAST(revenue * 100 AS HUGEINT) + sales_count) // (2 * sales_count) AS DOUBLE) / 100 AS avg_basket
FROM totals
