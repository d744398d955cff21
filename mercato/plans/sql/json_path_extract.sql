SELECT source_file, line_number,
       CASE WHEN json_type(line, '$.product_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') AND length(json_extract_string(line, '$.product_id')) <= 50 THEN json_extract_string(line, '$.product_id') END AS product_id,
       CASE WHEN json_type(line, '$.product_category') NOT IN ('OBJECT', 'ARRAY', 'NULL') AND length(json_extract_string(line, '$.product_category')) <= 100 THEN json_extract_string(line, '$.product_category') END AS product_category,
       CASE WHEN json_type(line, '$.region') NOT IN ('OBJECT', 'ARRAY', 'NULL') AND length(json_extract_string(line, '$.region')) <= 100 THEN json_extract_string(line, '$.region') END AS region,
       CASE WHEN json_type(line, '$.country') NOT IN ('OBJECT', 'ARRAY', 'NULL') AND length(json_extract_string(line, '$.country')) <= 100 THEN json_extract_string(line, '$.country') END AS country,
       CASE WHEN json_type(line, '$.warehouse') NOT IN ('OBJECT', 'ARRAY', 'NULL') AND length(json_extract_string(line, '$.warehouse')) <= 200 THEN json_extract_string(line, '$.warehouse') END AS warehouse,
       CASE WHEN json_type(line, '$.current_stock') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(line, '$.current_stock') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(line, '$.current_stock') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(json_extract_string(line, '$.current_stock') AS DECIMAL(38,10)) AS BIGINT) END AS current_stock,
       CASE WHEN json_type(line, '$.reorder_point') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(line, '$.reorder_point') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(line, '$.reorder_point') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(json_extract_string(line, '$.reorder_point') AS DECIMAL(38,10)) AS BIGINT) END AS reorder_point,
       CASE WHEN json_type(line, '$.lead_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(line, '$.lead_time') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(line, '$.lead_time') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(json_extract_string(line, '$.lead_time') AS DECIMAL(38,10)) AS BIGINT) END AS lead_time,
       CASE WHEN json_type(line, '$.last_restock_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.last_restock_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(line, '$.last_restock_date'), '%Y-%m-%d') AS DATE) END AS last_restock_date
FROM landing_records WHERE starts_with(source_file, 'landing/inventory/') AND length(trim(line, ' ')) > 0
  AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
