SELECT customer_id, trim(name, ' ') AS name, date_of_birth,
       CASE WHEN gender IN ('Male', 'Female', 'Other') THEN gender ELSE 'Unknown' END AS gender,
       trim(region, ' ') AS region, trim(country, ' ') AS country, trim(city, ' ') AS city,
       trim(marital_status, ' ') AS marital_status, CASE WHEN annual_income > 0 THEN annual_income END AS annual_income,
       CAST(2026 - year(date_of_birth) AS INTEGER) AS age
FROM customer_demographics WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name ASC NULLS LAST, date_of_birth ASC NULLS LAST,
    gender ASC NULLS LAST, region ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST,
    marital_status ASC NULLS LAST, annual_income ASC NULLS LAST) = 1
