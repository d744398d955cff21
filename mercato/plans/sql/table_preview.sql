-- needs: landing
, pi AS (SELECT 'inventory' AS table_name, source_file, line_number, line FROM inv_parsed WHERE reason IS NULL
            ORDER BY source_file, line_number LIMIT 5),
ps AS (SELECT 'store_locations' AS table_name, source_file, line_number, line FROM store_parsed WHERE reason IS NULL
       ORDER BY source_file, line_number LIMIT 5)
SELECT * FROM pi UNION ALL SELECT * FROM ps
