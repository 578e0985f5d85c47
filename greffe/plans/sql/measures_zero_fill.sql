SELECT enterprise, fiscal_year, marge_brute, marge_nette, roe, ratio_liquidite, taux_endettement FROM gold_financials
