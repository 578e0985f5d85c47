-- Every line of every filing text, with its first two CSV fields.
WITH split AS (
    SELECT * EXCLUDE (csv_text), regexp_split_to_array(regexp_replace(csv_text, '^\x{feff}', ''), '\r?\n') AS lines
    FROM filing_texts
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM split
), fielded AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM numbered
)
SELECT * EXCLUDE (fields), fields[1] AS code, fields[2] AS raw_value FROM fielded
