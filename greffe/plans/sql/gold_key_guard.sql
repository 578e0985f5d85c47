SELECT * FROM ledger WHERE length(enterprise) > 0 AND fiscal_year != 0
