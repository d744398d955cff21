-- needs: landing
, transactions_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(transaction_id AS VARCHAR) AS record_id, CASE WHEN transaction_id IS NULL OR transaction_date IS NULL OR amount IS NULL THEN
        'missing value' END AS flaw, row(trim(transaction_id, ' '), transaction_date, trim(transaction_type, ' '), amount, trim(payment_method, ' '),
        trim(entity, ' '), trim(region, ' '), trim(account_code, ' ')) AS content FROM financial_transactions)
    WINDOW w AS (PARTITION BY transaction_id, flaw ORDER BY transaction_date DESC, loaded_at DESC NULLS LAST, amount DESC, transaction_type NULLS
        LAST, payment_method NULLS LAST, entity NULLS LAST, region NULLS LAST, account_code NULLS LAST)),
promotions_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(promotion_id AS VARCHAR) AS record_id, CASE WHEN promotion_id IS NULL OR start_date IS NULL OR end_date IS NULL THEN
        'missing value' WHEN start_date > end_date THEN 'reversed dates' END AS flaw, row(trim(promotion_id, ' '), trim(product_category, ' '),
        trim(promotion_type, ' '), discount_percentage, start_date, end_date, trim(region, ' ')) AS content FROM promotions_data)
    WINDOW w AS (PARTITION BY promotion_id, flaw ORDER BY start_date, end_date DESC, product_category NULLS LAST, promotion_type NULLS LAST,
        discount_percentage NULLS LAST, region NULLS LAST)),
campaigns_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS record_id, CASE WHEN campaign_id IS NULL OR start_date IS NULL OR end_date IS NULL THEN
        'missing value' WHEN start_date > end_date THEN 'reversed dates' END AS flaw, row(trim(campaign_id, ' '), trim(campaign_name, ' '),
        trim(campaign_type, ' '), trim(product_category, ' '), trim(target_audience, ' '), start_date, end_date, trim(region, ' '), budget, reach,
        conversion_rate) AS content FROM marketing_campaigns)
    WINDOW w AS (PARTITION BY campaign_id, flaw ORDER BY start_date, end_date DESC, campaign_name NULLS LAST, campaign_type NULLS LAST,
        product_category NULLS LAST, target_audience NULLS LAST, region NULLS LAST, budget NULLS LAST, reach NULLS LAST, conversion_rate NULLS LAST)),
customers_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(customer_id AS VARCHAR) AS record_id, CASE WHEN customer_id IS NULL THEN 'missing value' END AS flaw, row(customer_id,
        trim(name, ' '), date_of_birth, trim(gender, ' '), trim(region, ' '), trim(country, ' '), trim(city, ' '), trim(marital_status, ' '),
        annual_income) AS content FROM customer_demographics)
    WINDOW w AS (PARTITION BY customer_id, flaw ORDER BY name NULLS LAST, date_of_birth NULLS LAST, gender NULLS LAST, region NULLS LAST, country
        NULLS LAST, city NULLS LAST, marital_status NULLS LAST, annual_income NULLS LAST)),
reviews_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(review_id AS VARCHAR) AS record_id, CASE WHEN review_id IS NULL OR product_id IS NULL OR review_date IS NULL THEN
        'missing value' END AS flaw, row(review_id, trim(product_id, ' '), trim(reviewer_id, ' '), trim(reviewer_name, ' '), rating, review_date,
        trim(review_title, ' '), trim(review_text, ' ')) AS content FROM product_reviews)
    WINDOW w AS (PARTITION BY review_id, flaw ORDER BY review_date DESC, product_id NULLS LAST, reviewer_id NULLS LAST, reviewer_name NULLS LAST,
        rating NULLS LAST, review_title NULLS LAST, review_text NULLS LAST)),
service_interactions_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(interaction_id AS VARCHAR) AS record_id, CASE WHEN interaction_id IS NULL OR interaction_date IS NULL THEN 'missing value'
        END AS flaw, row(trim(interaction_id, ' '), interaction_date, trim(interaction_type, ' '), trim(issue_category, ' '), trim(description, ' '),
        duration_minutes, trim(resolution_status, ' '), trim(follow_up_required, ' '), customer_satisfaction) AS content FROM
        customer_service_interactions)
    WINDOW w AS (PARTITION BY interaction_id, flaw ORDER BY interaction_date DESC, interaction_type NULLS LAST, issue_category NULLS LAST, description
        NULLS LAST, duration_minutes NULLS LAST, resolution_status NULLS LAST, follow_up_required NULLS LAST, customer_satisfaction NULLS LAST)),
inventory_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(trim(product_id, ' ') AS VARCHAR) AS record_id, CASE WHEN product_id IS NULL THEN 'missing value' END AS flaw,
        row(trim(product_id, ' '), trim(product_category, ' '), trim(region, ' '), trim(country, ' '), trim(warehouse, ' '), current_stock,
        reorder_point, lead_time, last_restock_date) AS content FROM inv_loaded)
    WINDOW w AS (PARTITION BY trim(product_id, ' '), trim(warehouse, ' '), flaw ORDER BY last_restock_date DESC NULLS FIRST, trim(product_category,
        ' ') NULLS LAST, trim(region, ' ') NULLS LAST, trim(country, ' ') NULLS LAST, current_stock NULLS LAST, reorder_point NULLS LAST, lead_time
        NULLS LAST)),
stores_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(trim(store_id, ' ') AS VARCHAR) AS record_id, CASE WHEN store_id IS NULL THEN 'missing value' END AS flaw, row(trim(store_id,
        ' '), trim(store_name, ' '), trim(store_type, ' '), trim(region, ' '), trim(country, ' '), trim(city, ' '), trim(address, ' '), postal_code,
        square_footage, employee_count) AS content FROM store_loaded)
    WINDOW w AS (PARTITION BY trim(store_id, ' '), flaw ORDER BY trim(store_name, ' ') NULLS LAST, trim(store_type, ' ') NULLS LAST, trim(region, ' ')
        NULLS LAST, trim(country, ' ') NULLS LAST, trim(city, ' ') NULLS LAST, trim(address, ' ') NULLS LAST, postal_code NULLS LAST, square_footage
        NULLS LAST, employee_count NULLS LAST)),
shipments_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(shipment_id AS VARCHAR) AS record_id, CASE WHEN shipment_id IS NULL OR ship_date IS NULL THEN 'missing value' END AS flaw,
        row(trim(shipment_id, ' '), trim(order_id, ' '), ship_date, estimated_delivery, trim(shipping_method, ' '), trim(status, ' '), shipping_cost,
        trim(destination_region, ' '), trim(destination_country, ' '), trim(carrier, ' ')) AS content FROM logistics_and_shipping)
    WINDOW w AS (PARTITION BY shipment_id, flaw ORDER BY ship_date DESC, order_id NULLS LAST, estimated_delivery NULLS LAST, shipping_method NULLS
        LAST, status NULLS LAST, shipping_cost NULLS LAST, destination_region NULLS LAST, destination_country NULLS LAST, carrier NULLS LAST)),
suppliers_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(supplier_id AS VARCHAR) AS record_id, CASE WHEN supplier_id IS NULL THEN 'missing value' END AS flaw, row(trim(supplier_id,
        ' '), trim(supplier_name, ' '), trim(product_category, ' '), trim(region, ' '), trim(country, ' '), trim(city, ' '), lead_time,
        reliability_score, trim(quality_rating, ' ')) AS content FROM sup_loaded)
    WINDOW w AS (PARTITION BY supplier_id, flaw ORDER BY supplier_name NULLS LAST, product_category NULLS LAST, region NULLS LAST, country NULLS LAST,
        city NULLS LAST, lead_time NULLS LAST, reliability_score NULLS LAST, quality_rating NULLS LAST)),
employees_rows AS (
    SELECT record_id, flaw, content, row_number() OVER w AS place, first_value(content) OVER w AS kept
    FROM (SELECT *, CAST(employee_id AS VARCHAR) AS record_id, CASE WHEN employee_id IS NULL THEN 'missing value' END AS flaw, row(trim(employee_id,
        ' '), trim(name, ' '), date_of_birth, hire_date, trim(department, ' '), trim(job_title, ' '), salary, trim(region, ' '), trim(country, ' '),
        trim(email, ' ')) AS content FROM emp_loaded)
    WINDOW w AS (PARTITION BY employee_id, flaw ORDER BY hire_date NULLS LAST, name NULLS LAST, date_of_birth NULLS LAST, department NULLS LAST,
        job_title NULLS LAST, salary NULLS LAST, region NULLS LAST, country NULLS LAST, email NULLS LAST)),
marked AS (
    SELECT 'transactions' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM transactions_rows
    UNION ALL SELECT 'promotions' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM promotions_rows
    UNION ALL SELECT 'campaigns' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM campaigns_rows
    UNION ALL SELECT 'customers' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM customers_rows
    UNION ALL SELECT 'reviews' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM reviews_rows
    UNION ALL SELECT 'service_interactions' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM service_interactions_rows
    UNION ALL SELECT 'inventory' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM inventory_rows
    UNION ALL SELECT 'stores' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM stores_rows
    UNION ALL SELECT 'shipments' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM shipments_rows
    UNION ALL SELECT 'suppliers' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM suppliers_rows
    UNION ALL SELECT 'employees' AS table_name, record_id, flaw, place, content IS NOT DISTINCT FROM kept AS same FROM employees_rows)
SELECT table_name, record_id, coalesce(flaw, CASE WHEN same THEN 'copy' ELSE 'other version' END) AS reason, count(*) AS dropped_rows
FROM marked WHERE flaw IS NOT NULL OR place > 1 GROUP BY ALL
