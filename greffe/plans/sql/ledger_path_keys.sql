SELECT path, enterprise, fiscal_year, reference FROM filing_texts
