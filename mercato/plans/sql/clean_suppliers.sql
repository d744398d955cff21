-- needs: landing
, csu AS (
    SELECT * FROM sup_loaded WHERE supplier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY supplier_id
        ORDER BY supplier_name ASC NULLS LAST, product_category ASC NULLS LAST, region ASC NULLS LAST, country ASC NULLS LAST,
                 city ASC NULLS LAST, lead_time ASC NULLS LAST, reliability_score ASC NULLS LAST, quality_rating ASC NULLS LAST) = 1)
SELECT supplier_id, trim(supplier_name, ' ') AS supplier_name, trim(product_category, ' ') AS product_category,
       trim(region, ' ') AS region, trim(country, ' ') AS country, trim(city, ' ') AS city,
       CASE WHEN lead_time > 0 THEN lead_time END AS lead_time,
       CASE WHEN reliability_score BETWEEN 0 AND 1 THEN reliability_score END AS reliability_score,
       trim(quality_rating, ' ') AS quality_rating
FROM csu
