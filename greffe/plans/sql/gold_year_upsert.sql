SELECT enterprise, fiscal_year,
    CASE WHEN NOT filed THEN 'kept' WHEN stored.enterprise IS NULL THEN 'created'
         WHEN count(*) OVER same_year = 2 THEN 'replaced' ELSE 'added' END AS action,
    len(directors)::INT AS n_directors, years.* EXCLUDE (enterprise, fiscal_year, filed)
FROM (SELECT *, false AS filed FROM gold_financials UNION ALL SELECT *, true FROM gold_from_filing_files) years
LEFT JOIN directors_update stored USING (enterprise)
WINDOW same_year AS (PARTITION BY enterprise, fiscal_year)
QUALIFY filed = bool_or(filed) OVER same_year
