SELECT enterprise, fiscal_year, list_sort(list(fiscal_year) OVER company) AS years, * EXCLUDE (enterprise, fiscal_year)
FROM gold_financials
WINDOW company AS (PARTITION BY enterprise)
QUALIFY fiscal_year = max(fiscal_year) OVER company
