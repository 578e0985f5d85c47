-- The non-empty lines after each filing's first, with trimmed codes and exact amounts.
SELECT path, line_no, nullif(trim(code, ' '), '') AS trimmed, raw_value,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(replace(raw_value, ',', '.') AS DECIMAL(20, 2)) END AS amount,
    row_number() OVER (PARTITION BY path, trimmed ORDER BY line_no DESC) = 1 AS is_last
FROM filing_lines WHERE line_no > 1 AND line != ''
