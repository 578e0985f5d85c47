SELECT row_number() OVER (ORDER BY src_pos)::INT AS position, replace(enterprise_number, '.', '') AS enterprise
FROM enterprise WHERE enterprise_number != ''
QUALIFY position <= 100
