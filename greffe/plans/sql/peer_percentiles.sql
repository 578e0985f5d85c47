WITH placed AS (
    SELECT enterprise, fiscal_year, ratio,
        100 * (rank() OVER (PARTITION BY division, fiscal_year, ratio ORDER BY round(value, 6)) - 1)
            / nullif(count(*) OVER (PARTITION BY division, fiscal_year, ratio) - 1, 0) AS percentile
    FROM sector_ratios
)
SELECT enterprise, fiscal_year, division,
    max(percentile) FILTER (ratio = 'marge_nette') AS marge_nette_percentile,
    max(percentile) FILTER (ratio = 'roe') AS roe_percentile,
    max(percentile) FILTER (ratio = 'taux_endettement') AS taux_endettement_percentile
FROM company_year_panel LEFT JOIN placed USING (enterprise, fiscal_year)
GROUP BY enterprise, fiscal_year, division
