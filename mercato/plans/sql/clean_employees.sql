-- needs: landing
, cem AS (
    SELECT * FROM emp_loaded WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id
        ORDER BY hire_date ASC NULLS LAST, name ASC NULLS LAST, date_of_birth ASC NULLS LAST, department ASC NULLS LAST,
                 job_title ASC NULLS LAST, salary ASC NULLS LAST, region ASC NULLS LAST, country ASC NULLS LAST,
                 email ASC NULLS LAST) = 1)
SELECT employee_id, trim(name, ' ') AS name, date_of_birth, hire_date, trim(department, ' ') AS department,
       trim(job_title, ' ') AS job_title, CASE WHEN salary > 0 THEN salary END AS salary, trim(region, ' ') AS region,
       trim(country, ' ') AS country, lower(trim(email, ' ')) AS email,
       CAST(2026 - year(hire_date) AS INTEGER) AS years_of_service
FROM cem
