, y AS (SELECT region, entity, transaction_year AS year, sum(amount) AS spent FROM sales WHERE transaction_year < 2026 GROUP BY ALL),
grid AS (SELECT DISTINCT region, year + d AS year FROM y, (VALUES (0), (1)) v(d) WHERE year + d < 2026),
-- Every customer (or the sales without one) of a region in each of its years, with this and last year's spending.
c AS (
    SELECT g.region, g.year, e.entity,
           (SELECT min(y.year) FROM y WHERE y.region IS NOT DISTINCT FROM g.region AND y.entity IS NOT DISTINCT FROM e.entity) AS first_year,
           now.spent AS now, was.spent AS was
    FROM grid g JOIN (SELECT DISTINCT region, entity FROM y) e ON e.region IS NOT DISTINCT FROM g.region
    LEFT JOIN y now ON now.region IS NOT DISTINCT FROM g.region AND now.entity IS NOT DISTINCT FROM e.entity AND now.year = g.year
    LEFT JOIN y was ON was.region IS NOT DISTINCT FROM g.region AND was.entity IS NOT DISTINCT FROM e.entity AND was.year = g.year - 1
)
SELECT region, year, coalesce(sum(now), 0) AS revenue, coalesce(sum(was), 0) AS previous_revenue,
       coalesce(sum(now) FILTER (entity IS NOT NULL AND first_year = year), 0) AS new_revenue,
       coalesce(sum(now) FILTER (entity IS NOT NULL AND first_year < year AND was IS NULL), 0) AS regained_revenue,
       coalesce(-sum(was) FILTER (entity IS NOT NULL AND now IS NULL), 0) AS lost_revenue,
       coalesce(sum(now - was) FILTER (entity IS NOT NULL), 0) AS retained_change,
       coalesce(sum(coalesce(now, 0) - coalesce(was, 0)) FILTER (entity IS NULL), 0) AS unidentified_change,
       count(now) FILTER (entity IS NOT NULL AND first_year = year) AS new_customers,
       count(now) FILTER (entity IS NOT NULL AND first_year < year AND was IS NULL) AS regained_customers,
       count(was) FILTER (entity IS NOT NULL AND now IS NULL) AS lost_customers,
       count(now - was) FILTER (entity IS NOT NULL) AS retained_customers
FROM c GROUP BY region, year
