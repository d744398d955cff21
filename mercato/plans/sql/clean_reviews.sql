SELECT review_id, trim(product_id, ' ') AS product_id, trim(reviewer_id, ' ') AS reviewer_id,
       trim(reviewer_name, ' ') AS reviewer_name, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating,
       review_date, trim(review_title, ' ') AS review_title, trim(review_text, ' ') AS review_text,
       CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' WHEN rating <= 2 THEN 'Negative'
            ELSE 'Unknown' END AS sentiment
FROM product_reviews WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_date DESC, product_id ASC NULLS LAST,
    reviewer_id ASC NULLS LAST, reviewer_name ASC NULLS LAST, rating ASC NULLS LAST, review_title ASC NULLS LAST,
    review_text ASC NULLS LAST) = 1
