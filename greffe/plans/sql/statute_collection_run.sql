WITH members AS (
    SELECT enterprise_number, replace(enterprise_number, '.', '') AS enterprise FROM sector_cohort
)
SELECT enterprise_number,
    CASE WHEN enterprise NOT IN (SELECT enterprise FROM statute_pages) OR status_code = 429 THEN 'pending'
         WHEN status_code = 400 THEN 'no_data' WHEN phase IS NOT NULL THEN 'error'
         WHEN deeds > 0 THEN 'done' ELSE 'no_data' END AS status,
    status_code AS failed_code, coalesce(deeds, 0)::INT AS n_statutes
FROM members
LEFT JOIN statute_failures USING (enterprise)
LEFT JOIN (SELECT enterprise, count(*) AS deeds FROM statute_manifest GROUP BY enterprise) USING (enterprise)
