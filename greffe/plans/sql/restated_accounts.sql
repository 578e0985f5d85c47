SELECT enterprise, fiscal_year, reference, lag(reference) OVER in_order AS previous_reference,
    revenue::DOUBLE AS chiffre_affaires, result::DOUBLE AS resultat_net,
    (revenue - lag(revenue) OVER in_order)::DOUBLE AS revenue_change,
    (result - lag(result) OVER in_order)::DOUBLE AS result_change,
    revenue_change != 0 OR result_change != 0 AS restated
FROM ledger_filings
WINDOW in_order AS (PARTITION BY enterprise, fiscal_year ORDER BY reference)
QUALIFY previous_reference IS NOT NULL
