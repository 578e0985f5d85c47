WITH expected AS (
    SELECT enterprise_number, day, replace(enterprise_number, '.', '') AS enterprise,
        unnest(range(2021, 2026))::INT AS fiscal_year
    FROM sector_cohort LEFT JOIN register_dates ON text = start_date
)
SELECT enterprise_number, fiscal_year,
    CASE WHEN count(chiffre_affaires) > 0 THEN 'in_gold' WHEN count(path) > 0 THEN 'downloaded'
         WHEN count(csv_path) > 0 THEN 'csv_missing' WHEN count(pdf_path) > 0 THEN 'pdf_only'
         WHEN year(day) > fiscal_year THEN 'not_started' ELSE 'not_listed' END AS state
FROM expected
LEFT JOIN gold_financials USING (enterprise, fiscal_year)
LEFT JOIN ledger_path_keys USING (enterprise, fiscal_year)
LEFT JOIN deposit_fetch_plan USING (enterprise, fiscal_year)
GROUP BY enterprise_number, fiscal_year, day
