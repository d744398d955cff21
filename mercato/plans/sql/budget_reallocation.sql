, st AS (SELECT avg(conversion_rate) AS r FROM camps),
t AS (SELECT campaign_type, CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget,
             round(100.0 * sum(budget) / sum(sum(budget)) OVER (), 2) AS current_pct, avg(conversion_rate) AS rate
      FROM camps GROUP BY campaign_type),
w AS (SELECT campaign_type, total_budget, current_pct,
             CASE WHEN rate > 1.2 * r THEN 'raise 30%' WHEN rate < 0.8 * r THEN 'cut 40%' ELSE 'hold' END AS recommendation FROM t, st),
x AS (SELECT *, CAST(current_pct AS DECIMAL(10,2)) * CASE recommendation WHEN 'raise 30%' THEN 1.3 WHEN 'cut 40%' THEN 0.6 ELSE 1 END AS wt FROM w)
SELECT campaign_type, total_budget, CAST(current_pct AS DOUBLE) AS current_pct, recommendation,
       CAST(round(100.0 * wt / nullif(sum(wt) OVER (), 0), 2) AS DOUBLE) AS recommended_pct
FROM x
