SELECT path, enterprise, fiscal_year, reference, code, raw_value FROM filing_lines WHERE trim(line, ' ') != ''
