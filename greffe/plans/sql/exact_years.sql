-- Exact amounts and nullable ratios per company and year, from the whole ledger, from its latest filings,
-- and from the downloaded files.
SELECT origin, enterprise, fiscal_year,
    coalesce(sum(amount) FILTER (code = '70'), 0) AS chiffre_affaires,
    coalesce(sum(amount) FILTER (code = '60'), 0) AS achats,
    coalesce(sum(amount) FILTER (code = '71'), 0) AS variation_stocks,
    coalesce(sum(amount) FILTER (code = '9901'), 0) AS ebit,
    coalesce(sum(amount) FILTER (code = '9904'), 0) AS resultat_net,
    coalesce(sum(amount) FILTER (code IN ('10', '11', '12', '13', '14', '15')), 0) AS fonds_propres,
    coalesce(sum(amount) FILTER (code = '100'), 0) AS capital_souscrit,
    coalesce(sum(amount) FILTER (code IN ('54', '55')), 0) AS tresorerie,
    coalesce(sum(amount) FILTER (code IN ('17', '43')), 0) AS dettes_financieres,
    chiffre_affaires - achats + variation_stocks AS marge_brute,
    100 * resultat_net::DOUBLE / nullif(chiffre_affaires, 0) + 0 AS marge_nette,
    100 * resultat_net::DOUBLE / nullif(fonds_propres, 0) + 0 AS roe,
    tresorerie::DOUBLE / nullif(dettes_financieres, 0) + 0 AS ratio_liquidite,
    100 * dettes_financieres::DOUBLE / nullif(fonds_propres, 0) + 0 AS taux_endettement
FROM (
    SELECT * FROM all_ledger_lines
    UNION ALL
    SELECT * REPLACE ('latest' AS origin) FROM all_ledger_lines WHERE origin = 'ledger'
    QUALIFY reference = max(reference) OVER (PARTITION BY enterprise, fiscal_year)
)
GROUP BY origin, enterprise, fiscal_year
HAVING bool_or(code IN ('70', '60', '71', '9901', '9904', '54', '55', '17', '43', '100'))
