-- The one label of each code.
SELECT CASE WHEN category LIKE 'Nace%' THEN 'Nace' ELSE category END AS domain, code, description AS label
FROM registry_code
WHERE code != '' AND description != '' AND domain IN ('Status', 'JuridicalForm', 'Nace')
QUALIFY row_number() OVER (PARTITION BY domain, code ORDER BY if(domain = 'Nace', src_pos, -src_pos)) = 1
