SELECT 'nested' AS stage, 1 AS position, 1 AS finished_in_run, count(*) AS n_rows FROM entity_nest
UNION ALL SELECT 'silver', 2, 1, count(*) FROM silver_build
UNION ALL SELECT 'worklist', 3, 1, count(*) FROM worklist_rebuild
UNION ALL SELECT 'gold', 4, 2, count(*) FROM gold_financials
UNION ALL SELECT 'directors', 5, 2, count(*) FROM directors_update
UNION ALL SELECT 'profiles', 6, 2, count(*) FROM company_profile
