SELECT source_file,
       CASE WHEN starts_with(source_file, 'landing/inventory/') THEN 'inventory'
            WHEN source_file = 'landing/store_locations.json' THEN 'store_locations'
            WHEN source_file = 'landing/supplier_information.csv' THEN 'supplier_information'
            WHEN source_file = 'landing/employee_records.csv' THEN 'employee_records' END AS target_table,
       count(*) AS records, CAST(NULL AS TIMESTAMP) AS first_loaded_at
FROM landing_records GROUP BY source_file
UNION ALL
SELECT source_file, 'financial_transactions', count(*), CAST(min(loaded_at) AS TIMESTAMP) FROM financial_transactions GROUP BY source_file
