-- One row per company, year and measure, with the place and label that the dashboard gives the measure.
SELECT *
FROM (UNPIVOT (SELECT * FROM gold_financials) ON COLUMNS(* EXCLUDE (enterprise, fiscal_year))
    INTO NAME metric VALUE value)
JOIN (VALUES
    (1, 'chiffre_affaires', 'Chiffre d''affaires'), (2, 'achats', 'Achats'),
    (3, 'variation_stocks', 'Variation des stocks'), (4, 'ebit', 'EBIT'), (5, 'resultat_net', 'Résultat net'),
    (6, 'fonds_propres', 'Fonds propres'), (7, 'capital_souscrit', 'Capital souscrit'),
    (8, 'tresorerie', 'Trésorerie'), (9, 'dettes_financieres', 'Dettes financières'),
    (10, 'marge_brute', 'Marge brute'), (11, 'marge_nette', 'Marge nette'), (12, 'roe', 'ROE'),
    (13, 'ratio_liquidite', 'Ratio de liquidité'), (14, 'taux_endettement', 'Taux d''endettement')
) AS labels(position, metric, label) USING (metric)
