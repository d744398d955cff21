-- needs: landing
, ci AS (
    SELECT trim(product_id, ' ') AS product_id, trim(product_category, ' ') AS product_category, trim(region, ' ') AS region,
           trim(country, ' ') AS country, trim(warehouse, ' ') AS warehouse, current_stock, reorder_point, lead_time, last_restock_date
    FROM inv_loaded WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(product_id, ' '), trim(warehouse, ' ')
        ORDER BY last_restock_date DESC NULLS FIRST, trim(product_category, ' ') ASC NULLS LAST, trim(region, ' ') ASC NULLS LAST,
                 trim(country, ' ') ASC NULLS LAST, current_stock ASC NULLS LAST, reorder_point ASC NULLS LAST,
                 lead_time ASC NULLS LAST) = 1)
SELECT product_id, product_category, region, country, warehouse,
       CASE WHEN current_stock IS NULL OR current_stock < 0 THEN 0 ELSE current_stock END AS current_stock,
       CASE WHEN reorder_point > 0 THEN reorder_point END AS reorder_point, CASE WHEN lead_time > 0 THEN lead_time END AS lead_time,
       last_restock_date, coalesce(current_stock <= reorder_point, false) AS is_low_stock
FROM ci
