SELECT path, code, value_num, value_text FROM filing_text_parse WHERE is_last
