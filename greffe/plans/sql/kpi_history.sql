SELECT enterprise, row_number()
    OVER (PARTITION BY enterprise ORDER BY fiscal_year DESC, reference DESC)::INT AS position,
    fiscal_year, reference, entity, period_end, chiffre_affaires, ebitda, resultat_net, marge_nette, autonomie_fin
FROM filing_kpis WHERE enterprise IS NOT NULL AND fiscal_year IS NOT NULL
