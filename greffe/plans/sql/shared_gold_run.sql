WITH years AS (
    SELECT *, list(DISTINCT origin) OVER (PARTITION BY enterprise) AS origins
    FROM exact_years WHERE origin IN ('ledger', 'files')
    QUALIFY row_number() OVER (PARTITION BY enterprise, fiscal_year ORDER BY origin = 'files' DESC) = 1
), companies AS (
    SELECT *, list(fiscal_year) OVER (PARTITION BY enterprise ORDER BY fiscal_year) AS years,
        (chiffre_affaires * 100)::HUGEINT AS cents
    FROM years QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY enterprise)
), shown AS (
    SELECT * REPLACE (coalesce(name, '') AS name)
    FROM companies
    LEFT JOIN profile_names USING (enterprise)
    LEFT JOIN latest_pages USING (enterprise)
    LEFT JOIN page_boards USING (enterprise, capture_id)
)
SELECT enterprise, CASE origins WHEN ['ledger'] THEN 'ledger' WHEN ['files'] THEN 'filings' ELSE 'both' END AS origin,
    name, years, len(directors)::INT AS n_directors, fiscal_year,
    chiffre_affaires::DOUBLE AS chiffre_affaires, resultat_net::DOUBLE AS resultat_net,
    if(cents < 0, '-', '') || CASE
        WHEN abs(cents) >= 100000000000 THEN ((abs(cents) + 500000000) // 1000000000)::DECIMAL(30) * 0.01 || ' Md'
        WHEN abs(cents) >= 100000000 THEN ((abs(cents) + 500000) // 1000000)::DECIMAL(30) * 0.01 || ' M'
        WHEN abs(cents) >= 100000 THEN ((abs(cents) + 500) // 1000)::DECIMAL(30) * 0.01 || ' k'
        ELSE replace((abs(cents)::DECIMAL(30) * 0.01)::VARCHAR, '.', ',') END AS revenue_text,
    len(list_filter(['hôtel', 'camping|gîte', '^04', '7[0-9]7'],
        lambda pattern: regexp_matches(enterprise, pattern, 'i') OR regexp_matches(name, pattern, 'i')
    ))::INT AS n_matches,
    len(years)::INT AS exported_years, len(directors)::INT AS exported_directors
FROM shown
