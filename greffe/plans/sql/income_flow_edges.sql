SELECT enterprise, fiscal_year, source, target, weight::DOUBLE AS value
FROM ledger_years, LATERAL (VALUES
    ('Chiffre d''affaires', 'Achats', greatest(achats, 0)),
    ('Chiffre d''affaires', 'Marge brute',
        coalesce(nullif(marge_brute, 0), chiffre_affaires - greatest(achats, 0) + greatest(variation_stocks, 0))),
    ('Marge brute', 'EBIT', ebit),
    ('Marge brute', 'Pertes d''exploitation', -ebit),
    ('EBIT', 'Résultat net', CASE WHEN ebit > 0 THEN resultat_net END),
    ('Pertes d''exploitation', 'Perte nette', CASE WHEN ebit < 0 THEN -resultat_net END)
) AS edge(source, target, weight)
WHERE weight > 0
