-- The exact amounts and nullable ratios behind gold.
SELECT * EXCLUDE (origin) FROM exact_years WHERE origin = 'ledger'
