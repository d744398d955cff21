-- needs: landing
, ci AS (
    SELECT trim(product_id, ' ') AS product_id, trim(product_category, ' ') AS product_category, trim(region, ' ') AS region,
           trim(country, ' ') AS country, trim(warehouse, ' ') AS warehouse, current_stock, reorder_point, lead_time, last_restock_date
    FROM inv_loaded WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(product_id, ' '), trim(warehouse, ' ')
        ORDER BY last_restock_date DESC NULLS FIRST, trim(product_category, ' ') ASC NULLS LAST, trim(region, ' ') ASC NULLS LAST,
                 trim(country, ' ') ASC NULLS LAST, current_stock ASC NULLS LAST, reorder_point ASC NULLS LAST,
                 lead_time ASC NULLS LAST) = 1), cst AS (
    SELECT trim(store_id, ' ') AS store_id, trim(store_name, ' ') AS store_name, trim(store_type, ' ') AS store_type,
           trim(region, ' ') AS region, trim(country, ' ') AS country, trim(city, ' ') AS city, trim(address, ' ') AS address,
           postal_code, square_footage, employee_count
    FROM store_loaded WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(store_id, ' ')
        ORDER BY trim(store_name, ' ') ASC NULLS LAST, trim(store_type, ' ') ASC NULLS LAST, trim(region, ' ') ASC NULLS LAST,
                 trim(country, ' ') ASC NULLS LAST, trim(city, ' ') ASC NULLS LAST, trim(address, ' ') ASC NULLS LAST,
                 postal_code ASC NULLS LAST, square_footage ASC NULLS LAST, employee_count ASC NULLS LAST) = 1), csu AS (
    SELECT * FROM sup_loaded WHERE supplier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY supplier_id
        ORDER BY supplier_name ASC NULLS LAST, product_category ASC NULLS LAST, region ASC NULLS LAST, country ASC NULLS LAST,
                 city ASC NULLS LAST, lead_time ASC NULLS LAST, reliability_score ASC NULLS LAST, quality_rating ASC NULLS LAST) = 1), cem AS (
    SELECT * FROM emp_loaded WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id
        ORDER BY hire_date ASC NULLS LAST, name ASC NULLS LAST, date_of_birth ASC NULLS LAST, department ASC NULLS LAST,
                 job_title ASC NULLS LAST, salary ASC NULLS LAST, region ASC NULLS LAST, country ASC NULLS LAST,
                 email ASC NULLS LAST) = 1)
SELECT 'transactions' AS table_name, (SELECT count(*) FROM tx) AS row_count
UNION ALL SELECT 'promotions', (SELECT count(*) FROM promos)
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM camps)
UNION ALL SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM customer_demographics)
UNION ALL SELECT 'reviews', (SELECT count(DISTINCT review_id) FROM product_reviews WHERE product_id IS NOT NULL AND review_date IS NOT NULL)
UNION ALL SELECT 'service_interactions', (SELECT count(DISTINCT interaction_id) FROM customer_service_interactions WHERE interaction_date IS NOT NULL)
UNION ALL SELECT 'inventory', (SELECT count(*) FROM ci)
UNION ALL SELECT 'stores', (SELECT count(*) FROM cst)
UNION ALL SELECT 'shipments', (SELECT count(DISTINCT shipment_id) FROM logistics_and_shipping WHERE ship_date IS NOT NULL)
UNION ALL SELECT 'suppliers', (SELECT count(*) FROM csu)
UNION ALL SELECT 'employees', (SELECT count(*) FROM cem)
