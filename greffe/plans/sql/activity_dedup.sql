SELECT * FROM activity
QUALIFY row_number() OVER (PARTITION BY entity_number, nace_code ORDER BY src_pos) = 1
