SELECT enterprise, fiscal_year, coalesce(COLUMNS(* EXCLUDE (enterprise, fiscal_year)), 0)::DOUBLE
FROM (
    PIVOT (SELECT * FROM all_ledger_lines WHERE origin = 'ledger')
    ON code IN ('70' AS chiffre_affaires, '60' AS achats, '71' AS variation_stocks, '9901' AS ebit,
        '9904' AS resultat_net, '54' AS code_54, '55' AS code_55, '17' AS code_17, '43' AS code_43,
        '100' AS capital_souscrit)
    USING sum(amount) GROUP BY enterprise, fiscal_year
) SEMI JOIN account_code_filter USING (enterprise, fiscal_year)
