SELECT division, fiscal_year, ratio, count(*) AS n_companies,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM sector_ratios GROUP BY division, fiscal_year, ratio
