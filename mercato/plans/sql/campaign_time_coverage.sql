, known AS (SELECT region, start_date, end_date FROM camps WHERE region IS NOT NULL),
days AS (
    SELECT CAST(d AS DATE) AS d FROM (SELECT min(start_date) AS a, max(end_date) AS b FROM known),
        unnest(generate_series(CAST(date_trunc('year', a) AS TIMESTAMP), CAST(date_trunc('year', b) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY)) t(d)),
marked AS (
    SELECT r.region, d, EXISTS (SELECT 1 FROM known k WHERE k.region = r.region AND d BETWEEN start_date AND end_date) AS runs
    FROM (SELECT DISTINCT region FROM known) r CROSS JOIN days),
islands AS (
    SELECT region, year(d) AS y, d, runs, row_number() OVER (PARTITION BY region, year(d) ORDER BY d)
        - row_number() OVER (PARTITION BY region, year(d), runs ORDER BY d) AS island FROM marked),
gaps AS (SELECT region, y, max(n) AS gap FROM (SELECT region, y, island, count(*) AS n FROM islands WHERE NOT runs GROUP BY ALL) GROUP BY ALL)
SELECT m.region, CAST(year(d) AS INTEGER) AS year, CAST(count(*) FILTER (runs) AS INTEGER) AS covered_days, CAST(count(*) AS INTEGER) AS days_in_year,
       CAST((20000 * count(*) FILTER (runs) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS coverage_pct,
       CAST(coalesce(any_value(gap), 0) AS INTEGER) AS longest_gap_days
FROM marked m LEFT JOIN gaps g ON g.region = m.region AND g.y = year(m.d) GROUP BY m.region, year(d)
