WITH shown AS (
    SELECT enterprise, capture_id, name AS page_name,
        try_cast(regexp_extract(establishment_count, '^[0-9]+') AS BIGINT) AS page_units,
        enterprise[1:4] || '.' || enterprise[5:7] || '.' || enterprise[8:] AS number,
        trim(regexp_replace(lower(nfc_normalize(name)), '[\s\pZ\x0b\x85]+', ' ', 'g'), ' ') AS folded_name
    FROM profile_page_extract WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY enterprise ORDER BY fetched_at DESC, capture_id DESC) = 1
), registered AS (
    SELECT number,
        EXISTS (SELECT 1 FROM denomination d JOIN folded_texts ON text = d.denomination
                WHERE entity_number = number AND type_of_denomination = '001' AND folded = folded_name) AS name_matches,
        (SELECT count(*) FROM establishment WHERE enterprise_number = number) AS register_units
    FROM shown WHERE number IN (SELECT enterprise_number FROM enterprise)
)
SELECT enterprise, capture_id, page_name, page_units, register_units IS NOT NULL AS in_register, name_matches,
    register_units, page_units = register_units AS units_match
FROM shown LEFT JOIN registered USING (number)
