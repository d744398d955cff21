-- needs: landing
, lc AS (
    SELECT 'financial_transactions' AS table_name, (SELECT count(*) FROM financial_transactions) AS rows_loaded
    UNION ALL SELECT 'promotions_data', (SELECT count(*) FROM promotions_data)
    UNION ALL SELECT 'marketing_campaigns', (SELECT count(*) FROM marketing_campaigns)
    UNION ALL SELECT 'customer_demographics', (SELECT count(*) FROM customer_demographics)
    UNION ALL SELECT 'product_reviews', (SELECT count(*) FROM product_reviews)
    UNION ALL SELECT 'customer_service_interactions', (SELECT count(*) FROM customer_service_interactions)
    UNION ALL SELECT 'logistics_and_shipping', (SELECT count(*) FROM logistics_and_shipping)
    UNION ALL SELECT 'inventory', (SELECT count(*) FROM inv_loaded)
    UNION ALL SELECT 'store_locations', (SELECT count(*) FROM store_loaded)
    UNION ALL SELECT 'supplier_information', (SELECT count(*) FROM sup_loaded)
    UNION ALL SELECT 'employee_records', (SELECT count(*) FROM emp_loaded)),
cc AS (SELECT * FROM customer_demographics WHERE customer_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name ASC NULLS LAST, date_of_birth ASC NULLS LAST) = 1),
cr AS (SELECT DISTINCT review_id FROM product_reviews WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL)
SELECT 'bronze' AS layer, table_name, rows_loaded AS row_count FROM lc
UNION ALL SELECT 'silver', 'customer_demographics', (SELECT count(*) FROM cc)
UNION ALL SELECT 'silver', 'financial_transactions', (SELECT count(*) FROM tx)
UNION ALL SELECT 'silver', 'promotions', (SELECT count(*) FROM promos)
UNION ALL SELECT 'silver', 'marketing_campaigns', (SELECT count(*) FROM camps)
UNION ALL SELECT 'silver', 'product_reviews', (SELECT count(*) FROM cr)
