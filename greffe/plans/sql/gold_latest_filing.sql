SELECT * FROM (
    SELECT enterprise, fiscal_year, max(reference) AS reference, count(DISTINCT reference) AS n_filings
    FROM ledger GROUP BY enterprise, fiscal_year
) JOIN (
    SELECT enterprise, fiscal_year, coalesce(COLUMNS(* EXCLUDE (origin, enterprise, fiscal_year)), 0)::DOUBLE
    FROM exact_years WHERE origin = 'latest'
) USING (enterprise, fiscal_year)
