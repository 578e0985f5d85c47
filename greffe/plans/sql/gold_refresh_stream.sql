SELECT * FROM gold_from_filing_files
