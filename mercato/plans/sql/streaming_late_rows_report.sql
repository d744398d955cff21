, files AS (
    SELECT source_file, min(loaded_at) AS loaded_at, row_number() OVER (ORDER BY min(loaded_at) NULLS FIRST, source_file NULLS FIRST) AS place
    FROM financial_transactions GROUP BY source_file),
ranked AS (
    SELECT f.place, t.source_file, t.transaction_id, t.transaction_date, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date DESC, t.loaded_at DESC NULLS LAST, amount DESC, transaction_type ASC NULLS LAST,
                 payment_method ASC NULLS LAST, entity ASC NULLS LAST, region ASC NULLS LAST, account_code ASC NULLS LAST,
                 t.source_file ASC NULLS LAST) AS choice
    FROM financial_transactions t JOIN files f ON t.source_file IS NOT DISTINCT FROM f.source_file
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL),
best AS (SELECT place, transaction_id, min(choice) AS choice FROM ranked GROUP BY ALL),
replaced AS (
    SELECT n.place, n.transaction_id, min(o.choice) AS old FROM best n
    JOIN best o ON o.transaction_id = n.transaction_id AND o.place < n.place
    GROUP BY n.place, n.transaction_id, n.choice HAVING n.choice < min(o.choice)),
sums AS (
    SELECT r.place, count(*) AS n, min(k.transaction_date) AS d FROM replaced r
    JOIN ranked k ON k.transaction_id = r.transaction_id AND k.choice = r.old GROUP BY r.place)
SELECT source_file, loaded_at, coalesce(n, 0) AS replaced_rows, d AS earliest_replaced_date,
       CAST(date_diff('day', d, CAST(loaded_at AS DATE)) AS INTEGER) AS max_days_back
FROM files LEFT JOIN sums USING (place)
