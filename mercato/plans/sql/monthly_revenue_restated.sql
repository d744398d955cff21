, months AS (SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM financial_transactions WHERE transaction_date IS NOT NULL),
then_rows AS (
    SELECT m, t.* FROM months
    JOIN financial_transactions t ON t.loaded_at < CAST(m + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY m, transaction_id
        ORDER BY transaction_date DESC, loaded_at DESC NULLS LAST, amount DESC, transaction_type ASC NULLS LAST,
                 payment_method ASC NULLS LAST, entity ASC NULLS LAST, region ASC NULLS LAST, account_code ASC NULLS LAST,
                 source_file ASC NULLS LAST) = 1),
at_close AS (
    SELECT m, count(*) AS n, sum(abs(amount)) AS r FROM then_rows
    WHERE date_trunc('month', transaction_date) = m AND trim(transaction_type, ' ') = 'Sale' GROUP BY m),
today AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS m, count(*) AS n, sum(amount) AS r FROM sales GROUP BY 1),
both_versions AS (
    SELECT coalesce(a.m, t.m) AS month_start, coalesce(a.n, 0) AS sales_at_close, CAST(coalesce(a.r, 0) AS DECIMAL(22,2)) AS revenue_at_close,
           coalesce(t.n, 0) AS sales_now, CAST(coalesce(t.r, 0) AS DECIMAL(22,2)) AS revenue_now
    FROM at_close a FULL JOIN today t ON a.m = t.m)
SELECT *, CASE WHEN revenue_at_close <> 0 THEN
           sign(revenue_now - revenue_at_close) * CAST((2 * 10000 * CAST(abs(revenue_now - revenue_at_close) * 100 AS HUGEINT)
               + CAST(revenue_at_close * 100 AS HUGEINT)) // (2 * CAST(revenue_at_close * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS change_pct
FROM both_versions
