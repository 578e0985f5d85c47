SELECT enterprise, metric, position, label,
    max(value) FILTER (fiscal_year = 2019) AS y2019, max(value) FILTER (fiscal_year = 2020) AS y2020,
    max(value) FILTER (fiscal_year = 2021) AS y2021, max(value) FILTER (fiscal_year = 2022) AS y2022,
    max(value) FILTER (fiscal_year = 2023) AS y2023, max(value) FILTER (fiscal_year = 2024) AS y2024,
    max(value) FILTER (fiscal_year = 2025) AS y2025
FROM labelled_measures
GROUP BY enterprise, metric, position, label
