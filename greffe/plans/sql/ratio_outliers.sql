SELECT enterprise, fiscal_year, division, value AS marge_nette, median(value) OVER sector AS median,
    mad(value) OVER sector AS mad, 0.6745 * (value - median) / nullif(mad, 0) AS score
FROM sector_ratios WHERE ratio = 'marge_nette'
WINDOW sector AS (PARTITION BY division, fiscal_year)
QUALIFY count(*) OVER sector >= 5 AND abs(score) > 3.5
