SELECT *,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(replace(raw_value, ',', '.') AS DECIMAL(20, 2))::DOUBLE END AS amount
FROM ledger
