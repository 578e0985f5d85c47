SELECT enterprise, fiscal_year, coalesce(COLUMNS(* EXCLUDE (origin, enterprise, fiscal_year)), 0)::DOUBLE
FROM exact_years WHERE origin = 'files'
