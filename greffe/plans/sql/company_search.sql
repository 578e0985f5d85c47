SELECT pattern, enterprise, name,
    CASE WHEN regexp_matches(enterprise, pattern, 'i') AND regexp_matches(name, pattern, 'i') THEN 'both'
         WHEN regexp_matches(enterprise, pattern, 'i') THEN 'number'
         WHEN regexp_matches(name, pattern, 'i') THEN 'name' END AS matched_on
FROM (
    SELECT DISTINCT enterprise, coalesce(name, '') AS name,
        unnest(['hôtel', 'camping|gîte', '^04', '7[0-9]7']) AS pattern
    FROM company_year_panel
)
WHERE matched_on IS NOT NULL
