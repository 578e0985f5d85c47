SELECT enterprise, fiscal_year, coalesce(COLUMNS(* EXCLUDE (enterprise, fiscal_year)), 0)::DOUBLE
FROM ledger_years
