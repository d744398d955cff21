SELECT transaction_id, transaction_date, amount, entity, region, promotion_status, promotion_id,
       promotion_type, discount_percentage
FROM (SELECT s.transaction_id, s.transaction_date, s.amount, s.entity, s.region,
             CASE WHEN p.promotion_id IS NULL THEN 'Without Promotion' ELSE 'With Promotion' END AS promotion_status,
             p.promotion_id, p.promotion_type, p.discount_percentage,
             row_number() OVER (PARTITION BY s.transaction_id ORDER BY p.start_date ASC, p.promotion_id ASC) AS rn
      FROM sales s LEFT JOIN promos p ON s.region = p.region AND s.transaction_date BETWEEN p.start_date AND p.end_date)
WHERE rn = 1
