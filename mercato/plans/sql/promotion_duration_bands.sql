, j AS (
    SELECT p.promotion_id, p.discount_percentage, p.promotion_duration_days, s.transaction_id, s.amount
    FROM promos p LEFT JOIN sp s ON s.promotion_id = p.promotion_id),
b AS (
    SELECT CASE WHEN promotion_duration_days <= 7 THEN '1 week or less' WHEN promotion_duration_days <= 14 THEN '1-2 weeks'
                WHEN promotion_duration_days <= 21 THEN '2-3 weeks' ELSE 'over 3 weeks' END AS duration_band,
           count(DISTINCT promotion_id) AS promotion_count,
           CAST((2 * CAST(sum(discount_percentage) * 10000 AS HUGEINT) + count(discount_percentage)) // nullif(2 * count(discount_percentage), 0) AS DOUBLE) / 100 AS avg_discount_pct,
           count(transaction_id) AS sales_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
    FROM j GROUP BY 1)
SELECT *, CAST(round(revenue / promotion_count, 2) AS DOUBLE) AS revenue_per_promotion FROM b
