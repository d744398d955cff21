, cust AS (
    SELECT customer_id, trim(name, ' ') AS name, date_of_birth, trim(region, ' ') AS region
    FROM customer_demographics WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name ASC NULLS LAST, date_of_birth ASC NULLS LAST, gender ASC NULLS LAST,
        region ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST, marital_status ASC NULLS LAST, annual_income ASC NULLS LAST) = 1
),
-- All customers of each sale's name, and those among them in its region.
named AS (
    SELECT s.transaction_id, s.amount, s.transaction_year, count(c.customer_id) AS everywhere,
           count(c.customer_id) FILTER (c.region = s.region) AS here,
           list(c) AS candidates, list(c) FILTER (c.region = s.region) AS local
    FROM sales s LEFT JOIN cust c ON c.name = s.entity GROUP BY ALL
),
chosen AS (SELECT *, CASE WHEN everywhere = 1 THEN candidates[1] WHEN here = 1 THEN local[1] END AS buyer FROM named),
told AS (
    SELECT *, transaction_year - year(buyer.date_of_birth) AS age,
           CASE WHEN everywhere = 0 THEN 'no record' WHEN everywhere > 1 AND here <> 1 THEN 'ambiguous' WHEN buyer.date_of_birth IS NULL THEN 'unknown age'
                WHEN age < 18 THEN 'minors' WHEN age <= 35 THEN 'young adults' WHEN age <= 50 THEN 'professionals' ELSE 'seniors' END AS audience
    FROM chosen
)
SELECT audience, count(DISTINCT buyer.customer_id) AS customers, count(*) AS sales_count, sum(amount) AS revenue,
       CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_basket
FROM told GROUP BY audience
