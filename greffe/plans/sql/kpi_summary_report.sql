-- Display strings are rounded in whole cents, with integer arithmetic.
WITH figures AS (
    SELECT enterprise, coalesce(nullif(name, ''), 'Nom indisponible') AS name, fiscal_year,
        p.chiffre_affaires, p.resultat_net, coalesce(roe, 0) AS roe,
        (y.resultat_net * 100)::HUGEINT AS result, (y.fonds_propres * 100)::HUGEINT AS equity,
        coalesce((2000 * abs(result) + abs(equity)) // nullif(2 * abs(equity), 0), 0) AS tenths,
        list_transform([(y.chiffre_affaires * 100)::HUGEINT, result], lambda cents: if(cents < 0, '-', '') || CASE
            WHEN abs(cents) >= 100000000000 THEN ((abs(cents) + 500000000) // 1000000000)::DECIMAL(30) * 0.01 || ' Md'
            WHEN abs(cents) >= 100000000 THEN ((abs(cents) + 500000) // 1000000)::DECIMAL(30) * 0.01 || ' M'
            WHEN abs(cents) >= 100000 THEN ((abs(cents) + 500) // 1000)::DECIMAL(30) * 0.01 || ' k'
            ELSE replace((abs(cents)::DECIMAL(30) * 0.01)::VARCHAR, '.', ',') END) AS texts
    FROM ledger_years y
    JOIN company_year_panel p USING (enterprise, fiscal_year)
    SEMI JOIN latest_exercice USING (enterprise, fiscal_year)
)
SELECT enterprise, name, fiscal_year, chiffre_affaires, resultat_net, roe, texts[1] AS revenue_text,
    texts[2] AS result_text, (sign(result) * sign(equity) * tenths)::DECIMAL(30) * 0.1 || ' %' AS roe_text
FROM figures
