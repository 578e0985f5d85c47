WITH located AS (
    SELECT entity_number, arg_min(zipcode, src_pos) AS zipcode,
        arg_min(zipcode, src_pos) FILTER (type_of_address = 'REGO') AS seat
    FROM address WHERE regexp_full_match(zipcode, '[0-9]{4}') GROUP BY entity_number
)
SELECT enterprise_number, owner.seat AS seat_zipcode, count(*) AS n_establishments,
    count(DISTINCT unit.zipcode) AS n_zipcodes,
    CASE WHEN owner.seat IS NOT NULL THEN count(*) FILTER (unit.zipcode != owner.seat) END AS n_away,
    min(day) AS first_opened, max(day) AS last_opened
FROM establishment
SEMI JOIN enterprise USING (enterprise_number)
LEFT JOIN register_dates ON text = start_date
LEFT JOIN located unit ON unit.entity_number = establishment_number
LEFT JOIN located owner ON owner.entity_number = enterprise_number
GROUP BY enterprise_number, owner.seat
