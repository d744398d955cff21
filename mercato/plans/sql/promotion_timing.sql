SELECT CAST(quarter(p.start_date) AS INTEGER) AS start_quarter, strftime(p.start_date, '%B') AS start_month,
       count(*) AS joined_rows, CAST((2 * CAST(sum(s.amount) * 100 AS HUGEINT) + count(s.amount)) // nullif(2 * count(s.amount), 0) AS DOUBLE) / 100 AS avg_basket
FROM promos p LEFT JOIN sp s ON s.promotion_id = p.promotion_id GROUP BY 1, 2
