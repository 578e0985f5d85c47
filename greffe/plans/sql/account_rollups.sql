SELECT enterprise, fiscal_year,
    (sum(amount) FILTER (account_group = 'fonds_propres'))::DOUBLE AS fonds_propres,
    (sum(amount) FILTER (account_group = 'tresorerie'))::DOUBLE AS tresorerie,
    (sum(amount) FILTER (account_group = 'dettes_financieres'))::DOUBLE AS dettes_financieres
FROM all_ledger_lines JOIN account_group_filter USING (enterprise, fiscal_year, reference, line_no)
WHERE origin = 'ledger'
GROUP BY enterprise, fiscal_year
