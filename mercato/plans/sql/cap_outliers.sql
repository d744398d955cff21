, cs AS (SELECT * FROM sales WHERE transaction_date <= DATE '2026-01-01' AND entity IS NOT NULL),
m AS (
    SELECT entity AS customer_name, arg_max_null(region, (transaction_date, transaction_id)) AS region,
           count(*) AS frequency, CAST(sum(amount) AS DOUBLE) AS monetary,
           CAST(date_diff('day', max(transaction_date), DATE '2026-01-01') AS INTEGER) AS recency_days,
           CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction_value,
           CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS INTEGER) AS customer_lifetime_days,
           sum(amount) AS money
    FROM cs GROUP BY entity HAVING sum(amount) > 0),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS rq, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fq,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq FROM m),
s AS (
    SELECT m.*,
           CAST(5 - ((recency_days > rq[1])::INT + (recency_days > rq[2])::INT + (recency_days > rq[3])::INT + (recency_days > rq[4])::INT) AS INTEGER) AS recency_score,
           CAST(1 + (frequency > fq[1])::INT + (frequency > fq[2])::INT + (frequency > fq[3])::INT + (frequency > fq[4])::INT AS INTEGER) AS frequency_score,
           CAST(1 + (monetary > mq[1])::INT + (monetary > mq[2])::INT + (monetary > mq[3])::INT + (monetary > mq[4])::INT AS INTEGER) AS monetary_score
    FROM m, q),
c AS (SELECT quantile_cont(recency_days, 0.99) AS cr, quantile_cont(frequency, 0.99) AS cf,
             quantile_cont(monetary, 0.99) AS cm, quantile_cont(avg_transaction_value, 0.99) AS ca FROM s)
SELECT customer_name, least(CAST(recency_days AS DOUBLE), cr) AS recency_days, least(CAST(frequency AS DOUBLE), cf) AS frequency,
       least(monetary, cm) AS monetary, least(avg_transaction_value, ca) AS avg_transaction_value
FROM s, c
