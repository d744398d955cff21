, cs AS (SELECT * FROM sales WHERE transaction_date <= DATE '2026-01-01' AND entity IS NOT NULL),
hist AS (SELECT * FROM cs WHERE transaction_date <= DATE '2025-12-02'),
base AS (
    SELECT entity AS customer_name, arg_max_null(region, (transaction_date, transaction_id)) AS region, count(*) AS total_purchases,
           CAST(sum(amount) AS DOUBLE) AS total_spent, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction_value,
           CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS INTEGER) AS customer_lifetime_days,
           CAST(date_diff('day', max(transaction_date), DATE '2025-12-02') AS INTEGER) AS days_since_last_purchase,
           count(DISTINCT date_trunc('month', transaction_date)) AS active_months
    FROM hist WHERE entity IN (SELECT entity FROM cs GROUP BY entity HAVING sum(amount) > 0) GROUP BY entity),
pr AS (SELECT h.entity, count(DISTINCT p.promotion_id) AS n, avg(CAST(p.discount_percentage AS DOUBLE)) AS d
       FROM hist h JOIN promos p ON h.region = p.region AND h.transaction_date BETWEEN p.start_date AND p.end_date GROUP BY h.entity),
cm AS (SELECT h.entity, count(DISTINCT c.campaign_id) AS n, avg(CAST(c.conversion_rate AS DOUBLE)) AS r
       FROM hist h JOIN camps c ON h.region = c.region AND h.transaction_date BETWEEN c.start_date AND c.end_date GROUP BY h.entity),
fut AS (SELECT DISTINCT entity FROM cs WHERE transaction_date > DATE '2025-12-02'),
pf AS (
    SELECT b.*, coalesce(pr.n, 0) AS promotions_received, coalesce(pr.d, 0.0) AS avg_discount_received,
           coalesce(cm.n, 0) AS campaigns_exposed, coalesce(cm.r, 0.0) AS avg_campaign_conversion,
           CAST(CASE WHEN fut.entity IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS will_purchase_next_30days,
           CASE WHEN days_since_last_purchase <= 90 THEN 'high' WHEN days_since_last_purchase <= 365 THEN 'medium' ELSE 'low' END AS propensity_segment
    FROM base b LEFT JOIN pr ON pr.entity = b.customer_name LEFT JOIN cm ON cm.entity = b.customer_name
    LEFT JOIN fut ON fut.entity = b.customer_name),
q AS (SELECT will_purchase_next_30days AS k, quantile_cont(total_spent, 0.25) AS q1, quantile_cont(total_spent, 0.5) AS median,
             quantile_cont(total_spent, 0.75) AS q3 FROM pf WHERE total_spent IS NOT NULL GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT k AS will_purchase_next_30days, q1, median, q3,
       min(CASE WHEN total_spent >= lf THEN total_spent END) AS lower_whisker,
       max(CASE WHEN total_spent <= uf THEN total_spent END) AS upper_whisker,
       count(*) FILTER (WHERE total_spent < lf OR total_spent > uf) AS outliers
FROM pf JOIN f ON pf.will_purchase_next_30days = f.k WHERE total_spent IS NOT NULL
GROUP BY k, q1, median, q3
