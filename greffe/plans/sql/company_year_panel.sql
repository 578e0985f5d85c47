SELECT enterprise, fiscal_year, name, status, zipcode, coalesce(zone, 'unknown') AS zone, main_nace,
    coalesce(division, 'unknown') AS division, in_cohort IS TRUE AS in_cohort,
    chiffre_affaires, ebit, resultat_net, fonds_propres, dettes_financieres
FROM gold_financials
LEFT JOIN company_traits ON enterprise_number = enterprise[1:4] || '.' || enterprise[5:7] || '.' || enterprise[8:]
