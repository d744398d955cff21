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
rj AS (SELECT CASE WHEN starts_with(source_file, 'landing/inventory/') THEN 'inventory'
                   WHEN source_file = 'landing/store_locations.json' THEN 'store_locations'
                   WHEN source_file = 'landing/supplier_information.csv' THEN 'supplier_information'
                   ELSE 'employee_records' END AS table_name, count(*) AS n FROM landing_rejected GROUP BY 1)
SELECT lc.table_name, lc.rows_loaded, coalesce(rj.n, 0) AS rows_rejected FROM lc LEFT JOIN rj USING (table_name)
