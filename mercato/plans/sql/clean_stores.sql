-- needs: landing
, cst AS (
    SELECT trim(store_id, ' ') AS store_id, trim(store_name, ' ') AS store_name, trim(store_type, ' ') AS store_type,
           trim(region, ' ') AS region, trim(country, ' ') AS country, trim(city, ' ') AS city, trim(address, ' ') AS address,
           postal_code, square_footage, employee_count
    FROM store_loaded WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(store_id, ' ')
        ORDER BY trim(store_name, ' ') ASC NULLS LAST, trim(store_type, ' ') ASC NULLS LAST, trim(region, ' ') ASC NULLS LAST,
                 trim(country, ' ') ASC NULLS LAST, trim(city, ' ') ASC NULLS LAST, trim(address, ' ') ASC NULLS LAST,
                 postal_code ASC NULLS LAST, square_footage ASC NULLS LAST, employee_count ASC NULLS LAST) = 1)
SELECT store_id, store_name, store_type, region, country, city, address, postal_code,
       CASE WHEN square_footage > 0 THEN square_footage END AS square_footage,
       CASE WHEN employee_count > 0 THEN employee_count END AS employee_count
FROM cst
