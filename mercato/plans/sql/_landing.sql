-- Typed loads of the landing lines (inventory, stores, suppliers, employees), continuing _silver.sql.
,
inv_k AS (
    SELECT source_file, line_number, line, NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS malformed
    FROM landing_records WHERE starts_with(source_file, 'landing/inventory/') AND length(trim(line, ' ')) > 0),
inv_kk AS (
    SELECT *,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'product_id'))[1] AS k_product_id,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'product_category'))[1] AS k_product_category,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'region'))[1] AS k_region,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'country'))[1] AS k_country,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'warehouse'))[1] AS k_warehouse,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'current_stock'))[1] AS k_current_stock,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'reorder_point'))[1] AS k_reorder_point,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'lead_time'))[1] AS k_lead_time,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'last_restock_date'))[1] AS k_last_restock_date
    FROM inv_k WHERE NOT malformed),
inv_tv AS (
    SELECT *,
           json_type(line, '$."' || k_product_id || '"') AS t_product_id, json_extract_string(line, '$."' || k_product_id || '"') AS s_product_id,
           json_type(line, '$."' || k_product_category || '"') AS t_product_category, json_extract_string(line, '$."' || k_product_category || '"') AS s_product_category,
           json_type(line, '$."' || k_region || '"') AS t_region, json_extract_string(line, '$."' || k_region || '"') AS s_region,
           json_type(line, '$."' || k_country || '"') AS t_country, json_extract_string(line, '$."' || k_country || '"') AS s_country,
           json_type(line, '$."' || k_warehouse || '"') AS t_warehouse, json_extract_string(line, '$."' || k_warehouse || '"') AS s_warehouse,
           json_type(line, '$."' || k_current_stock || '"') AS t_current_stock, json_extract_string(line, '$."' || k_current_stock || '"') AS s_current_stock,
           json_type(line, '$."' || k_reorder_point || '"') AS t_reorder_point, json_extract_string(line, '$."' || k_reorder_point || '"') AS s_reorder_point,
           json_type(line, '$."' || k_lead_time || '"') AS t_lead_time, json_extract_string(line, '$."' || k_lead_time || '"') AS s_lead_time,
           json_type(line, '$."' || k_last_restock_date || '"') AS t_last_restock_date, json_extract_string(line, '$."' || k_last_restock_date || '"') AS s_last_restock_date
    FROM inv_kk),
inv_parsed AS (
    SELECT source_file, line_number, line,
           CASE WHEN NOT (t_product_id IS NULL OR t_product_id = 'NULL') AND t_product_id NOT IN ('OBJECT', 'ARRAY') THEN s_product_id END AS product_id,
           CASE WHEN NOT (t_product_category IS NULL OR t_product_category = 'NULL') AND t_product_category NOT IN ('OBJECT', 'ARRAY') THEN s_product_category END AS product_category,
           CASE WHEN NOT (t_region IS NULL OR t_region = 'NULL') AND t_region NOT IN ('OBJECT', 'ARRAY') THEN s_region END AS region,
           CASE WHEN NOT (t_country IS NULL OR t_country = 'NULL') AND t_country NOT IN ('OBJECT', 'ARRAY') THEN s_country END AS country,
           CASE WHEN NOT (t_warehouse IS NULL OR t_warehouse = 'NULL') AND t_warehouse NOT IN ('OBJECT', 'ARRAY') THEN s_warehouse END AS warehouse,
           CASE WHEN t_current_stock IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_current_stock AS DECIMAL(38,10)) = floor(TRY_CAST(s_current_stock AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_current_stock AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL THEN TRY_CAST(TRY_CAST(s_current_stock AS DECIMAL(38,10)) AS BIGINT) END AS current_stock,
           CASE WHEN t_reorder_point IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_reorder_point AS DECIMAL(38,10)) = floor(TRY_CAST(s_reorder_point AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_reorder_point AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL THEN TRY_CAST(TRY_CAST(s_reorder_point AS DECIMAL(38,10)) AS BIGINT) END AS reorder_point,
           CASE WHEN t_lead_time IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_lead_time AS DECIMAL(38,10)) = floor(TRY_CAST(s_lead_time AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_lead_time AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL THEN TRY_CAST(TRY_CAST(s_lead_time AS DECIMAL(38,10)) AS BIGINT) END AS lead_time,
           CASE WHEN t_last_restock_date = 'VARCHAR' AND regexp_full_match(s_last_restock_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND CAST(try_strptime(s_last_restock_date, '%Y-%m-%d') AS DATE) IS NOT NULL THEN CAST(try_strptime(s_last_restock_date, '%Y-%m-%d') AS DATE) END AS last_restock_date,
           CASE WHEN NOT ((t_product_id IS NULL OR t_product_id = 'NULL') OR (t_product_id NOT IN ('OBJECT', 'ARRAY') AND length(s_product_id) <= 50)) THEN 'product_id' WHEN NOT ((t_product_category IS NULL OR t_product_category = 'NULL') OR (t_product_category NOT IN ('OBJECT', 'ARRAY') AND length(s_product_category) <= 100)) THEN 'product_category' WHEN NOT ((t_region IS NULL OR t_region = 'NULL') OR (t_region NOT IN ('OBJECT', 'ARRAY') AND length(s_region) <= 100)) THEN 'region' WHEN NOT ((t_country IS NULL OR t_country = 'NULL') OR (t_country NOT IN ('OBJECT', 'ARRAY') AND length(s_country) <= 100)) THEN 'country' WHEN NOT ((t_warehouse IS NULL OR t_warehouse = 'NULL') OR (t_warehouse NOT IN ('OBJECT', 'ARRAY') AND length(s_warehouse) <= 200)) THEN 'warehouse' WHEN NOT ((t_current_stock IS NULL OR t_current_stock = 'NULL') OR (t_current_stock IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_current_stock AS DECIMAL(38,10)) = floor(TRY_CAST(s_current_stock AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_current_stock AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL)) THEN 'current_stock' WHEN NOT ((t_reorder_point IS NULL OR t_reorder_point = 'NULL') OR (t_reorder_point IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_reorder_point AS DECIMAL(38,10)) = floor(TRY_CAST(s_reorder_point AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_reorder_point AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL)) THEN 'reorder_point' WHEN NOT ((t_lead_time IS NULL OR t_lead_time = 'NULL') OR (t_lead_time IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_lead_time AS DECIMAL(38,10)) = floor(TRY_CAST(s_lead_time AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_lead_time AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL)) THEN 'lead_time' WHEN NOT ((t_last_restock_date IS NULL OR t_last_restock_date = 'NULL') OR (t_last_restock_date = 'VARCHAR' AND regexp_full_match(s_last_restock_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND CAST(try_strptime(s_last_restock_date, '%Y-%m-%d') AS DATE) IS NOT NULL)) THEN 'last_restock_date' END AS reason
    FROM inv_tv
    UNION ALL BY NAME
    SELECT source_file, line_number, line, 'malformed' AS reason FROM inv_k WHERE malformed),
inv_loaded AS (SELECT source_file, line_number, product_id, product_category, region, country, warehouse, current_stock, reorder_point, lead_time, last_restock_date FROM inv_parsed WHERE reason IS NULL),
store_k AS (
    SELECT source_file, line_number, line, NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS malformed
    FROM landing_records WHERE source_file = 'landing/store_locations.json' AND length(trim(line, ' ')) > 0),
store_kk AS (
    SELECT *,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'store_id'))[1] AS k_store_id,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'store_name'))[1] AS k_store_name,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'store_type'))[1] AS k_store_type,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'region'))[1] AS k_region,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'country'))[1] AS k_country,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'city'))[1] AS k_city,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'address'))[1] AS k_address,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'postal_code'))[1] AS k_postal_code,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'square_footage'))[1] AS k_square_footage,
           list_sort(list_filter(json_keys(line), lambda k: lower(k) = 'employee_count'))[1] AS k_employee_count
    FROM store_k WHERE NOT malformed),
store_tv AS (
    SELECT *,
           json_type(line, '$."' || k_store_id || '"') AS t_store_id, json_extract_string(line, '$."' || k_store_id || '"') AS s_store_id,
           json_type(line, '$."' || k_store_name || '"') AS t_store_name, json_extract_string(line, '$."' || k_store_name || '"') AS s_store_name,
           json_type(line, '$."' || k_store_type || '"') AS t_store_type, json_extract_string(line, '$."' || k_store_type || '"') AS s_store_type,
           json_type(line, '$."' || k_region || '"') AS t_region, json_extract_string(line, '$."' || k_region || '"') AS s_region,
           json_type(line, '$."' || k_country || '"') AS t_country, json_extract_string(line, '$."' || k_country || '"') AS s_country,
           json_type(line, '$."' || k_city || '"') AS t_city, json_extract_string(line, '$."' || k_city || '"') AS s_city,
           json_type(line, '$."' || k_address || '"') AS t_address, json_extract_string(line, '$."' || k_address || '"') AS s_address,
           json_type(line, '$."' || k_postal_code || '"') AS t_postal_code, json_extract_string(line, '$."' || k_postal_code || '"') AS s_postal_code,
           json_type(line, '$."' || k_square_footage || '"') AS t_square_footage, json_extract_string(line, '$."' || k_square_footage || '"') AS s_square_footage,
           json_type(line, '$."' || k_employee_count || '"') AS t_employee_count, json_extract_string(line, '$."' || k_employee_count || '"') AS s_employee_count
    FROM store_kk),
store_parsed AS (
    SELECT source_file, line_number, line,
           CASE WHEN NOT (t_store_id IS NULL OR t_store_id = 'NULL') AND t_store_id NOT IN ('OBJECT', 'ARRAY') THEN s_store_id END AS store_id,
           CASE WHEN NOT (t_store_name IS NULL OR t_store_name = 'NULL') AND t_store_name NOT IN ('OBJECT', 'ARRAY') THEN s_store_name END AS store_name,
           CASE WHEN NOT (t_store_type IS NULL OR t_store_type = 'NULL') AND t_store_type NOT IN ('OBJECT', 'ARRAY') THEN s_store_type END AS store_type,
           CASE WHEN NOT (t_region IS NULL OR t_region = 'NULL') AND t_region NOT IN ('OBJECT', 'ARRAY') THEN s_region END AS region,
           CASE WHEN NOT (t_country IS NULL OR t_country = 'NULL') AND t_country NOT IN ('OBJECT', 'ARRAY') THEN s_country END AS country,
           CASE WHEN NOT (t_city IS NULL OR t_city = 'NULL') AND t_city NOT IN ('OBJECT', 'ARRAY') THEN s_city END AS city,
           CASE WHEN NOT (t_address IS NULL OR t_address = 'NULL') AND t_address NOT IN ('OBJECT', 'ARRAY') THEN s_address END AS address,
           CASE WHEN t_postal_code IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_postal_code AS DECIMAL(38,10)) = floor(TRY_CAST(s_postal_code AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_postal_code AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL THEN TRY_CAST(TRY_CAST(s_postal_code AS DECIMAL(38,10)) AS BIGINT) END AS postal_code,
           CASE WHEN t_square_footage IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(round(TRY_CAST(s_square_footage AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) IS NOT NULL THEN TRY_CAST(round(TRY_CAST(s_square_footage AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS square_footage,
           CASE WHEN t_employee_count IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_employee_count AS DECIMAL(38,10)) = floor(TRY_CAST(s_employee_count AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_employee_count AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL THEN TRY_CAST(TRY_CAST(s_employee_count AS DECIMAL(38,10)) AS BIGINT) END AS employee_count,
           CASE WHEN NOT ((t_store_id IS NULL OR t_store_id = 'NULL') OR (t_store_id NOT IN ('OBJECT', 'ARRAY') AND length(s_store_id) <= 50)) THEN 'store_id' WHEN NOT ((t_store_name IS NULL OR t_store_name = 'NULL') OR (t_store_name NOT IN ('OBJECT', 'ARRAY') AND length(s_store_name) <= 200)) THEN 'store_name' WHEN NOT ((t_store_type IS NULL OR t_store_type = 'NULL') OR (t_store_type NOT IN ('OBJECT', 'ARRAY') AND length(s_store_type) <= 50)) THEN 'store_type' WHEN NOT ((t_region IS NULL OR t_region = 'NULL') OR (t_region NOT IN ('OBJECT', 'ARRAY') AND length(s_region) <= 100)) THEN 'region' WHEN NOT ((t_country IS NULL OR t_country = 'NULL') OR (t_country NOT IN ('OBJECT', 'ARRAY') AND length(s_country) <= 100)) THEN 'country' WHEN NOT ((t_city IS NULL OR t_city = 'NULL') OR (t_city NOT IN ('OBJECT', 'ARRAY') AND length(s_city) <= 100)) THEN 'city' WHEN NOT ((t_address IS NULL OR t_address = 'NULL') OR (t_address NOT IN ('OBJECT', 'ARRAY') AND length(s_address) <= 300)) THEN 'address' WHEN NOT ((t_postal_code IS NULL OR t_postal_code = 'NULL') OR (t_postal_code IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_postal_code AS DECIMAL(38,10)) = floor(TRY_CAST(s_postal_code AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_postal_code AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL)) THEN 'postal_code' WHEN NOT ((t_square_footage IS NULL OR t_square_footage = 'NULL') OR (t_square_footage IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(round(TRY_CAST(s_square_footage AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) IS NOT NULL)) THEN 'square_footage' WHEN NOT ((t_employee_count IS NULL OR t_employee_count = 'NULL') OR (t_employee_count IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s_employee_count AS DECIMAL(38,10)) = floor(TRY_CAST(s_employee_count AS DECIMAL(38,10))) AND TRY_CAST(TRY_CAST(s_employee_count AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL)) THEN 'employee_count' END AS reason
    FROM store_tv
    UNION ALL BY NAME
    SELECT source_file, line_number, line, 'malformed' AS reason FROM store_k WHERE malformed),
store_loaded AS (SELECT source_file, line_number, store_id, store_name, store_type, region, country, city, address, postal_code, square_footage, employee_count FROM store_parsed WHERE reason IS NULL),
sup_f AS (
    SELECT source_file, line_number, line,
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
    FROM landing_records WHERE source_file = 'landing/supplier_information.csv' AND line_number > 1 AND length(trim(line, ' ')) > 0),
sup_s AS (
    SELECT source_file, line_number, line,
           CASE WHEN (CASE WHEN len(f) < 1 THEN NULL WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 1 THEN NULL WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END) END AS s_supplier_id,
           CASE WHEN (CASE WHEN len(f) < 2 THEN NULL WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 2 THEN NULL WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END) END AS s_supplier_name,
           CASE WHEN (CASE WHEN len(f) < 3 THEN NULL WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 3 THEN NULL WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END) END AS s_product_category,
           CASE WHEN (CASE WHEN len(f) < 4 THEN NULL WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 4 THEN NULL WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END) END AS s_region,
           CASE WHEN (CASE WHEN len(f) < 5 THEN NULL WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 5 THEN NULL WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END) END AS s_country,
           CASE WHEN (CASE WHEN len(f) < 6 THEN NULL WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 6 THEN NULL WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END) END AS s_city,
           CASE WHEN (CASE WHEN len(f) < 7 THEN NULL WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 7 THEN NULL WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END) END AS s_lead_time,
           CASE WHEN (CASE WHEN len(f) < 8 THEN NULL WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 8 THEN NULL WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END) END AS s_reliability_score,
           CASE WHEN (CASE WHEN len(f) < 9 THEN NULL WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 9 THEN NULL WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END) END AS s_quality_rating
    FROM sup_f),
sup_parsed AS (
    SELECT source_file, line_number, line,
           s_supplier_id AS supplier_id,
           s_supplier_name AS supplier_name,
           s_product_category AS product_category,
           s_region AS region,
           s_country AS country,
           s_city AS city,
           CASE WHEN regexp_full_match(s_lead_time, '[+-]?[0-9]+') THEN TRY_CAST(s_lead_time AS BIGINT) END AS lead_time,
           CASE WHEN regexp_full_match(s_reliability_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(s_reliability_score AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) END AS reliability_score,
           s_quality_rating AS quality_rating,
           CASE WHEN NOT (s_supplier_id IS NULL OR length(s_supplier_id) <= 50) THEN 'supplier_id' WHEN NOT (s_supplier_name IS NULL OR length(s_supplier_name) <= 200) THEN 'supplier_name' WHEN NOT (s_product_category IS NULL OR length(s_product_category) <= 100) THEN 'product_category' WHEN NOT (s_region IS NULL OR length(s_region) <= 100) THEN 'region' WHEN NOT (s_country IS NULL OR length(s_country) <= 100) THEN 'country' WHEN NOT (s_city IS NULL OR length(s_city) <= 100) THEN 'city' WHEN NOT (s_lead_time IS NULL OR (CASE WHEN regexp_full_match(s_lead_time, '[+-]?[0-9]+') THEN TRY_CAST(s_lead_time AS BIGINT) END) IS NOT NULL) THEN 'lead_time' WHEN NOT (s_reliability_score IS NULL OR (CASE WHEN regexp_full_match(s_reliability_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(s_reliability_score AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) END) IS NOT NULL) THEN 'reliability_score' WHEN NOT (s_quality_rating IS NULL OR length(s_quality_rating) <= 10) THEN 'quality_rating' END AS reason
    FROM sup_s),
sup_loaded AS (SELECT source_file, line_number, supplier_id, supplier_name, product_category, region, country, city, lead_time, reliability_score, quality_rating FROM sup_parsed WHERE reason IS NULL),
emp_f AS (
    SELECT source_file, line_number, line,
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
    FROM landing_records WHERE source_file = 'landing/employee_records.csv' AND line_number > 1 AND length(trim(line, ' ')) > 0),
emp_s AS (
    SELECT source_file, line_number, line,
           CASE WHEN (CASE WHEN len(f) < 1 THEN NULL WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 1 THEN NULL WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END) END AS s_employee_id,
           CASE WHEN (CASE WHEN len(f) < 2 THEN NULL WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 2 THEN NULL WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END) END AS s_name,
           CASE WHEN (CASE WHEN len(f) < 3 THEN NULL WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 3 THEN NULL WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END) END AS s_date_of_birth,
           CASE WHEN (CASE WHEN len(f) < 4 THEN NULL WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 4 THEN NULL WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END) END AS s_hire_date,
           CASE WHEN (CASE WHEN len(f) < 5 THEN NULL WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 5 THEN NULL WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END) END AS s_department,
           CASE WHEN (CASE WHEN len(f) < 6 THEN NULL WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 6 THEN NULL WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END) END AS s_job_title,
           CASE WHEN (CASE WHEN len(f) < 7 THEN NULL WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 7 THEN NULL WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END) END AS s_salary,
           CASE WHEN (CASE WHEN len(f) < 8 THEN NULL WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 8 THEN NULL WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END) END AS s_region,
           CASE WHEN (CASE WHEN len(f) < 9 THEN NULL WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 9 THEN NULL WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END) END AS s_country,
           CASE WHEN (CASE WHEN len(f) < 10 THEN NULL WHEN f[10] LIKE '"%"' AND length(f[10]) >= 2 THEN replace(f[10][2:-2], '""', '"') ELSE f[10] END) IN ('', 'NULL', 'null') THEN NULL ELSE (CASE WHEN len(f) < 10 THEN NULL WHEN f[10] LIKE '"%"' AND length(f[10]) >= 2 THEN replace(f[10][2:-2], '""', '"') ELSE f[10] END) END AS s_email
    FROM emp_f),
emp_parsed AS (
    SELECT source_file, line_number, line,
           s_employee_id AS employee_id,
           s_name AS name,
           CASE WHEN regexp_full_match(s_date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s_date_of_birth, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(s_date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s_date_of_birth, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(s_date_of_birth, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(s_date_of_birth, '%d-%b-%Y') AS DATE) END AS date_of_birth,
           CASE WHEN regexp_full_match(s_hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s_hire_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(s_hire_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s_hire_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(s_hire_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(s_hire_date, '%d-%b-%Y') AS DATE) END AS hire_date,
           s_department AS department,
           s_job_title AS job_title,
           CASE WHEN regexp_full_match(s_salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(s_salary AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS salary,
           s_region AS region,
           s_country AS country,
           s_email AS email,
           CASE WHEN NOT (s_employee_id IS NULL OR length(s_employee_id) <= 50) THEN 'employee_id' WHEN NOT (s_name IS NULL OR length(s_name) <= 100) THEN 'name' WHEN NOT (s_date_of_birth IS NULL OR (CASE WHEN regexp_full_match(s_date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s_date_of_birth, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(s_date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s_date_of_birth, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(s_date_of_birth, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(s_date_of_birth, '%d-%b-%Y') AS DATE) END) IS NOT NULL) THEN 'date_of_birth' WHEN NOT (s_hire_date IS NULL OR (CASE WHEN regexp_full_match(s_hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s_hire_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(s_hire_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s_hire_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(s_hire_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(s_hire_date, '%d-%b-%Y') AS DATE) END) IS NOT NULL) THEN 'hire_date' WHEN NOT (s_department IS NULL OR length(s_department) <= 100) THEN 'department' WHEN NOT (s_job_title IS NULL OR length(s_job_title) <= 200) THEN 'job_title' WHEN NOT (s_salary IS NULL OR (CASE WHEN regexp_full_match(s_salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(s_salary AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL) THEN 'salary' WHEN NOT (s_region IS NULL OR length(s_region) <= 100) THEN 'region' WHEN NOT (s_country IS NULL OR length(s_country) <= 100) THEN 'country' WHEN NOT (s_email IS NULL OR length(s_email) <= 200) THEN 'email' END AS reason
    FROM emp_s),
emp_loaded AS (SELECT source_file, line_number, employee_id, name, date_of_birth, hire_date, department, job_title, salary, region, country, email FROM emp_parsed WHERE reason IS NULL),
landing_rejected AS (
    SELECT source_file, line_number, line, reason FROM inv_parsed WHERE reason IS NOT NULL
    UNION ALL SELECT source_file, line_number, line, reason FROM store_parsed WHERE reason IS NOT NULL
    UNION ALL SELECT source_file, line_number, line, reason FROM sup_parsed WHERE reason IS NOT NULL
    UNION ALL SELECT source_file, line_number, line, reason FROM emp_parsed WHERE reason IS NOT NULL)
