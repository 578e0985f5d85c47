-- Each defined ratio of each company and year, with the company's division.
UNPIVOT (
    SELECT enterprise, fiscal_year, division, marge_nette, roe, ratio_liquidite, taux_endettement
    FROM financial_ratios JOIN company_year_panel USING (enterprise, fiscal_year)
) ON marge_nette, roe, ratio_liquidite, taux_endettement INTO NAME ratio VALUE value
