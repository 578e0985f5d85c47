SELECT enterprise, list(year ORDER BY year.fiscal_year) AS exercices
FROM (SELECT enterprise, struct_pack(*COLUMNS(* EXCLUDE (enterprise))) AS year FROM gold_financials)
GROUP BY enterprise
