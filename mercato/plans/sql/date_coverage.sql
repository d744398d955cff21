SELECT 'financial_transactions' AS table_name, min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       count(*) AS total_rows FROM financial_transactions
UNION ALL SELECT 'marketing_campaigns', min(start_date), max(end_date), count(*) FROM marketing_campaigns
UNION ALL SELECT 'product_reviews', min(review_date), max(review_date), count(*) FROM product_reviews
