-- needs: landing
, ci AS (
    SELECT trim(product_id, ' ') AS product_id, trim(product_category, ' ') AS product_category, trim(region, ' ') AS region,
           trim(country, ' ') AS country, trim(warehouse, ' ') AS warehouse, current_stock, reorder_point, lead_time, last_restock_date
    FROM inv_loaded WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(product_id, ' '), trim(warehouse, ' ')
        ORDER BY last_restock_date DESC NULLS FIRST, trim(product_category, ' ') ASC NULLS LAST, trim(region, ' ') ASC NULLS LAST,
                 trim(country, ' ') ASC NULLS LAST, current_stock ASC NULLS LAST, reorder_point ASC NULLS LAST,
                 lead_time ASC NULLS LAST) = 1),
inv AS (SELECT product_id, count(*) AS warehouses, sum(greatest(coalesce(current_stock, 0), 0)) AS total_stock,
               count(*) FILTER (current_stock <= reorder_point) AS low FROM ci GROUP BY product_id),
reviewed AS (SELECT review_id, trim(product_id, ' ') AS product_id, trim(reviewer_id, ' ') AS reviewer_id,
           trim(reviewer_name, ' ') AS reviewer_name, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating,
           review_date, trim(review_title, ' ') AS review_title, trim(review_text, ' ') AS review_text,
           CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' WHEN rating <= 2 THEN 'Negative'
                ELSE 'Unknown' END AS sentiment
    FROM product_reviews WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_date DESC, product_id ASC NULLS LAST,
        reviewer_id ASC NULLS LAST, reviewer_name ASC NULLS LAST, rating ASC NULLS LAST, review_title ASC NULLS LAST,
        review_text ASC NULLS LAST) = 1),
rev AS (SELECT product_id, count(*) AS reviews, count(*) FILTER (sentiment = 'Positive') AS positive,
               CAST((200 * sum(rating) + count(rating)) // nullif(2 * count(rating), 0) AS DOUBLE) / 100 AS avg_rating FROM reviewed GROUP BY product_id)
SELECT product_id, coalesce(reviews, 0) AS reviews, coalesce(positive, 0) AS positive_reviews, avg_rating, coalesce(warehouses, 0) AS warehouses,
       CAST(coalesce(total_stock, 0) AS BIGINT) AS total_stock, coalesce(low, 0) AS low_stock_warehouses,
       rank() OVER (ORDER BY coalesce(positive, 0) DESC) AS potential_rank
FROM rev FULL JOIN inv USING (product_id)
