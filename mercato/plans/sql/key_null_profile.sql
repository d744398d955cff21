-- needs: landing
SELECT 'customer_demographics' AS table_name, count(*) AS total_rows, count(DISTINCT customer_id) AS unique_ids,
       count(*) FILTER (WHERE annual_income IS NULL) AS null_values FROM customer_demographics
UNION ALL SELECT 'product_reviews', count(*), count(DISTINCT review_id), count(*) FILTER (WHERE review_text IS NULL) FROM product_reviews
UNION ALL SELECT 'inventory', count(*), count(DISTINCT product_id), count(*) FILTER (WHERE current_stock IS NULL) FROM inv_loaded
UNION ALL SELECT 'store_locations', count(*), count(DISTINCT store_id), count(*) FILTER (WHERE employee_count IS NULL) FROM store_loaded
