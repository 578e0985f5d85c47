SELECT division, fiscal_year, (row_number() OVER by_size)::INT AS rank, enterprise, name, p.chiffre_affaires,
    100 * p.chiffre_affaires / sum(y.chiffre_affaires) OVER sector AS share_pct,
    100 * (sum(y.chiffre_affaires) OVER by_size)::DOUBLE / sum(y.chiffre_affaires) OVER sector AS cumulative_share_pct
FROM ledger_years y JOIN company_year_panel p USING (enterprise, fiscal_year)
WHERE y.chiffre_affaires > 0
WINDOW sector AS (PARTITION BY division, fiscal_year),
    by_size AS (PARTITION BY division, fiscal_year ORDER BY y.chiffre_affaires DESC, enterprise)
QUALIFY rank <= 10
