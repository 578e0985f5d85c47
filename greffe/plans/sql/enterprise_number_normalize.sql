SELECT *, dotted IN (SELECT enterprise_number FROM enterprise) AS in_register
FROM (
    SELECT DISTINCT enterprise_number AS raw_number, regexp_replace(raw_number, '[^0-9]', '', 'g') AS digits,
        digits[1:4] || '.' || digits[5:7] || '.' || digits[8:] AS dotted
    FROM fetch_outcome
)
