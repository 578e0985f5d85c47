SELECT raw_number AS request, digits AS enterprise,
    CASE WHEN known.enterprise IS NULL THEN 'unknown' WHEN directors IS NULL THEN 'never_fetched'
         WHEN len(directors) = 0 THEN 'empty' ELSE 'listed' END AS state,
    directors
FROM enterprise_number_normalize LEFT JOIN directors_update known ON known.enterprise = digits
