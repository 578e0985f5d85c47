SELECT path, line_no, trimmed AS code, amount::DOUBLE AS value_num,
    CASE WHEN amount IS NULL THEN raw_value END AS value_text, is_last
FROM filing_values
