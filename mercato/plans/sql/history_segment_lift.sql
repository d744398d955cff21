, cs AS (SELECT transaction_id, transaction_date, amount, entity, region, payment_method FROM sales
              WHERE transaction_date <= DATE '2026-01-01' AND entity IS NOT NULL AND amount > 0),
cov AS (SELECT s.transaction_id, max(p.discount_percentage) AS d, count(p.promotion_id) AS n
        FROM cs s JOIN promos p ON s.region = p.region AND s.transaction_date BETWEEN p.start_date AND p.end_date
        GROUP BY s.transaction_id),
h AS (
    SELECT s.*,
           count(*) OVER w AS hist_n,
           sum(amount) OVER w AS hist_s,
           lag(transaction_date) OVER (PARTITION BY entity ORDER BY transaction_date, transaction_id) AS prev_date
    FROM cs s
    WINDOW w AS (PARTITION BY entity ORDER BY transaction_date, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rf AS (
    SELECT h.transaction_id, CAST(h.amount AS DOUBLE) AS amount, h.region, h.payment_method,
           CAST(month(h.transaction_date) AS INTEGER) AS month, CAST(dayofweek(h.transaction_date) + 1 AS INTEGER) AS day_of_week,
           CAST(CASE WHEN cov.transaction_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_promotion,
           coalesce(CAST(cov.d AS DOUBLE), 0.0) AS discount_percentage,
           h.hist_n AS customer_purchase_history, CAST(h.hist_s AS DOUBLE) / h.hist_n AS customer_avg_spend,
           CAST(date_diff('day', h.prev_date, h.transaction_date) AS INTEGER) AS days_since_last_purchase
    FROM h LEFT JOIN cov USING (transaction_id) WHERE h.hist_n > 0),
t AS (SELECT * FROM rf WHERE ('0x' || substr(md5('42:' || transaction_id), 1, 8))::UBIGINT % 5 = 0),
g AS (SELECT *, CASE WHEN customer_purchase_history > 0 AND customer_purchase_history <= 2 THEN 'new'
                     WHEN customer_purchase_history > 2 AND customer_purchase_history <= 5 THEN 'occasional'
                     WHEN customer_purchase_history > 5 AND customer_purchase_history <= 10 THEN 'regular'
                     WHEN customer_purchase_history > 10 AND customer_purchase_history <= 1000 THEN 'vip' END AS history_segment FROM t),
a AS (SELECT history_segment, avg(CASE WHEN has_promotion = 0 THEN amount END) AS mean_without,
             avg(CASE WHEN has_promotion = 1 THEN amount END) AS mean_with FROM g WHERE history_segment IS NOT NULL GROUP BY 1)
SELECT history_segment, mean_without, mean_with,
       CAST(round(100.0 * (mean_with - mean_without) / nullif(mean_without, 0), 2) AS DOUBLE) AS lift_pct
FROM a WHERE mean_without > 0
