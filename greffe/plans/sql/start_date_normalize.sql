SELECT kind, number, written, day AS start_date
FROM (
    SELECT 'enterprise' AS kind, enterprise_number AS number, start_date AS written FROM enterprise
    UNION ALL SELECT 'establishment', establishment_number, start_date FROM establishment
) LEFT JOIN register_dates ON text = written
