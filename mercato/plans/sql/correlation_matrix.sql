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
    LEFT JOIN fut ON fut.entity = b.customer_name)
SELECT 'total_purchases' AS feature_x, 'total_purchases' AS feature_y, CASE WHEN stddev_samp(CAST(total_purchases AS DOUBLE)) > 0 THEN 1.0 END AS correlation FROM pf
UNION ALL
SELECT 'total_purchases' AS feature_x, 'total_spent' AS feature_y, covar_samp(CASE WHEN total_purchases IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END, CASE WHEN total_purchases IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_purchases IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) * stddev_samp(CASE WHEN total_purchases IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_purchases' AS feature_x, 'avg_transaction_value' AS feature_y, covar_samp(CASE WHEN total_purchases IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END, CASE WHEN total_purchases IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_purchases IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) * stddev_samp(CASE WHEN total_purchases IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_purchases' AS feature_x, 'days_since_last_purchase' AS feature_y, covar_samp(CASE WHEN total_purchases IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END, CASE WHEN total_purchases IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_purchases IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) * stddev_samp(CASE WHEN total_purchases IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_purchases' AS feature_x, 'promotions_received' AS feature_y, covar_samp(CASE WHEN total_purchases IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END, CASE WHEN total_purchases IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_purchases IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) * stddev_samp(CASE WHEN total_purchases IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_purchases' AS feature_x, 'will_purchase_next_30days' AS feature_y, covar_samp(CASE WHEN total_purchases IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END, CASE WHEN total_purchases IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_purchases IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) * stddev_samp(CASE WHEN total_purchases IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_spent' AS feature_x, 'total_purchases' AS feature_y, covar_samp(CASE WHEN total_spent IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_spent AS DOUBLE) END, CASE WHEN total_spent IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_spent IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) * stddev_samp(CASE WHEN total_spent IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_spent' AS feature_x, 'total_spent' AS feature_y, CASE WHEN stddev_samp(CAST(total_spent AS DOUBLE)) > 0 THEN 1.0 END AS correlation FROM pf
UNION ALL
SELECT 'total_spent' AS feature_x, 'avg_transaction_value' AS feature_y, covar_samp(CASE WHEN total_spent IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(total_spent AS DOUBLE) END, CASE WHEN total_spent IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_spent IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) * stddev_samp(CASE WHEN total_spent IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_spent' AS feature_x, 'days_since_last_purchase' AS feature_y, covar_samp(CASE WHEN total_spent IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(total_spent AS DOUBLE) END, CASE WHEN total_spent IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_spent IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) * stddev_samp(CASE WHEN total_spent IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_spent' AS feature_x, 'promotions_received' AS feature_y, covar_samp(CASE WHEN total_spent IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(total_spent AS DOUBLE) END, CASE WHEN total_spent IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_spent IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) * stddev_samp(CASE WHEN total_spent IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'total_spent' AS feature_x, 'will_purchase_next_30days' AS feature_y, covar_samp(CASE WHEN total_spent IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(total_spent AS DOUBLE) END, CASE WHEN total_spent IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN total_spent IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) * stddev_samp(CASE WHEN total_spent IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'avg_transaction_value' AS feature_x, 'total_purchases' AS feature_y, covar_samp(CASE WHEN avg_transaction_value IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END, CASE WHEN avg_transaction_value IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) * stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'avg_transaction_value' AS feature_x, 'total_spent' AS feature_y, covar_samp(CASE WHEN avg_transaction_value IS NOT NULL AND total_spent IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END, CASE WHEN avg_transaction_value IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND total_spent IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) * stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'avg_transaction_value' AS feature_x, 'avg_transaction_value' AS feature_y, CASE WHEN stddev_samp(CAST(avg_transaction_value AS DOUBLE)) > 0 THEN 1.0 END AS correlation FROM pf
UNION ALL
SELECT 'avg_transaction_value' AS feature_x, 'days_since_last_purchase' AS feature_y, covar_samp(CASE WHEN avg_transaction_value IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END, CASE WHEN avg_transaction_value IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) * stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'avg_transaction_value' AS feature_x, 'promotions_received' AS feature_y, covar_samp(CASE WHEN avg_transaction_value IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END, CASE WHEN avg_transaction_value IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) * stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'avg_transaction_value' AS feature_x, 'will_purchase_next_30days' AS feature_y, covar_samp(CASE WHEN avg_transaction_value IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END, CASE WHEN avg_transaction_value IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) * stddev_samp(CASE WHEN avg_transaction_value IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'days_since_last_purchase' AS feature_x, 'total_purchases' AS feature_y, covar_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END, CASE WHEN days_since_last_purchase IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) * stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'days_since_last_purchase' AS feature_x, 'total_spent' AS feature_y, covar_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND total_spent IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END, CASE WHEN days_since_last_purchase IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND total_spent IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) * stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'days_since_last_purchase' AS feature_x, 'avg_transaction_value' AS feature_y, covar_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END, CASE WHEN days_since_last_purchase IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) * stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'days_since_last_purchase' AS feature_x, 'days_since_last_purchase' AS feature_y, CASE WHEN stddev_samp(CAST(days_since_last_purchase AS DOUBLE)) > 0 THEN 1.0 END AS correlation FROM pf
UNION ALL
SELECT 'days_since_last_purchase' AS feature_x, 'promotions_received' AS feature_y, covar_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END, CASE WHEN days_since_last_purchase IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) * stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'days_since_last_purchase' AS feature_x, 'will_purchase_next_30days' AS feature_y, covar_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END, CASE WHEN days_since_last_purchase IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) * stddev_samp(CASE WHEN days_since_last_purchase IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'promotions_received' AS feature_x, 'total_purchases' AS feature_y, covar_samp(CASE WHEN promotions_received IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END, CASE WHEN promotions_received IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN promotions_received IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) * stddev_samp(CASE WHEN promotions_received IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'promotions_received' AS feature_x, 'total_spent' AS feature_y, covar_samp(CASE WHEN promotions_received IS NOT NULL AND total_spent IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END, CASE WHEN promotions_received IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN promotions_received IS NOT NULL AND total_spent IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) * stddev_samp(CASE WHEN promotions_received IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'promotions_received' AS feature_x, 'avg_transaction_value' AS feature_y, covar_samp(CASE WHEN promotions_received IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END, CASE WHEN promotions_received IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN promotions_received IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) * stddev_samp(CASE WHEN promotions_received IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'promotions_received' AS feature_x, 'days_since_last_purchase' AS feature_y, covar_samp(CASE WHEN promotions_received IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END, CASE WHEN promotions_received IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN promotions_received IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) * stddev_samp(CASE WHEN promotions_received IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'promotions_received' AS feature_x, 'promotions_received' AS feature_y, CASE WHEN stddev_samp(CAST(promotions_received AS DOUBLE)) > 0 THEN 1.0 END AS correlation FROM pf
UNION ALL
SELECT 'promotions_received' AS feature_x, 'will_purchase_next_30days' AS feature_y, covar_samp(CASE WHEN promotions_received IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END, CASE WHEN promotions_received IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN promotions_received IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) * stddev_samp(CASE WHEN promotions_received IS NOT NULL AND will_purchase_next_30days IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'will_purchase_next_30days' AS feature_x, 'total_purchases' AS feature_y, covar_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END, CASE WHEN will_purchase_next_30days IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) * stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND total_purchases IS NOT NULL THEN CAST(total_purchases AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'will_purchase_next_30days' AS feature_x, 'total_spent' AS feature_y, covar_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND total_spent IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END, CASE WHEN will_purchase_next_30days IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND total_spent IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) * stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND total_spent IS NOT NULL THEN CAST(total_spent AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'will_purchase_next_30days' AS feature_x, 'avg_transaction_value' AS feature_y, covar_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END, CASE WHEN will_purchase_next_30days IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) * stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND avg_transaction_value IS NOT NULL THEN CAST(avg_transaction_value AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'will_purchase_next_30days' AS feature_x, 'days_since_last_purchase' AS feature_y, covar_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END, CASE WHEN will_purchase_next_30days IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) * stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND days_since_last_purchase IS NOT NULL THEN CAST(days_since_last_purchase AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'will_purchase_next_30days' AS feature_x, 'promotions_received' AS feature_y, covar_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END, CASE WHEN will_purchase_next_30days IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(will_purchase_next_30days AS DOUBLE) END) * stddev_samp(CASE WHEN will_purchase_next_30days IS NOT NULL AND promotions_received IS NOT NULL THEN CAST(promotions_received AS DOUBLE) END), 0) AS correlation FROM pf
UNION ALL
SELECT 'will_purchase_next_30days' AS feature_x, 'will_purchase_next_30days' AS feature_y, CASE WHEN stddev_samp(CAST(will_purchase_next_30days AS DOUBLE)) > 0 THEN 1.0 END AS correlation FROM pf
