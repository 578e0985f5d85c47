WITH coded AS (
    SELECT path, map_from_entries(list((coalesce(trimmed, ''), amount))) AS a,
        max(raw_value) FILTER (trimmed = 'Entity name') AS entity,
        max(raw_value) FILTER (trimmed = 'Accounting period end date') AS period_end
    FROM filing_values WHERE is_last GROUP BY path
)
SELECT path, enterprise, fiscal_year, reference, entity, period_end,
    coalesce(a['70'], 0)::DOUBLE AS chiffre_affaires,
    (coalesce(a['70'], 0) - coalesce(a['60'], 0))::DOUBLE AS marge_brute,
    (coalesce(a['9901'], 0) + coalesce(a['630'], 0))::DOUBLE AS ebitda,
    coalesce(a['9901'], 0)::DOUBLE AS ebit,
    coalesce(a['9904'], 0)::DOUBLE AS resultat_net,
    round(100 * marge_brute / nullif(chiffre_affaires, 0), 2) + 0 AS taux_marge_brute,
    round(100 * ebitda / nullif(chiffre_affaires, 0), 2) + 0 AS taux_ebitda,
    round(100 * resultat_net / nullif(chiffre_affaires, 0), 2) + 0 AS marge_nette,
    coalesce(a['54/58'], 0)::DOUBLE AS tresorerie,
    (coalesce(a['17'], 0) + coalesce(a['43'], 0))::DOUBLE AS dettes_fin,
    (coalesce(a['17'], 0) + coalesce(a['43'], 0) - coalesce(a['54/58'], 0))::DOUBLE AS dette_nette,
    coalesce(a['10/15'], 0)::DOUBLE AS fonds_propres,
    coalesce(a['20/58'], 0)::DOUBLE AS total_actif,
    round(100 * fonds_propres / nullif(total_actif, 0), 2) + 0 AS autonomie_fin
FROM coded JOIN ledger_path_keys USING (path)
