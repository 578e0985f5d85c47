WITH newest AS (
    SELECT enterprise, fiscal_year, after_first AS f, count(*) OVER same_year AS n_filings
    FROM ledger_filings
    WINDOW same_year AS (PARTITION BY enterprise, fiscal_year)
    QUALIFY reference = max(reference) OVER same_year
), compared AS (
    SELECT enterprise, fiscal_year, n_filings,
        unnest(['chiffre_affaires', 'resultat_net', 'marge_brute', 'tresorerie', 'fonds_propres', 'dettes_financieres'])
            AS measure,
        unnest([chiffre_affaires, resultat_net, marge_brute, tresorerie, fonds_propres, dettes_financieres]) AS in_gold,
        unnest([coalesce(f['70'], 0), coalesce(f['9904'], 0), coalesce(f['70'], 0) - coalesce(f['60'], 0),
            coalesce(f['54/58'], 0), coalesce(f['10/15'], 0), coalesce(f['17'], 0) + coalesce(f['43'], 0)]) AS filed
    FROM ledger_years JOIN newest USING (enterprise, fiscal_year)
)
SELECT enterprise, fiscal_year, measure, in_gold::DOUBLE AS gold_value, filed::DOUBLE AS filing_value,
    (in_gold - filed)::DOUBLE AS difference, n_filings
FROM compared WHERE abs(in_gold - filed) >= 0.01
