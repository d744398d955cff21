SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', transaction_date, CAST(loaded_at AS DATE)) > 7) AS late_rows,
       min(transaction_date) AS min_transaction_date, max(transaction_date) AS max_transaction_date
FROM financial_transactions GROUP BY source_file
