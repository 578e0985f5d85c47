SELECT enterprise, deposit_id, fetched_at AS first_seen_at, response_id, reference, fiscal_year
FROM deposit_listing_parse WHERE deposit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY enterprise, deposit_id ORDER BY fetched_at, response_id, position) = 1
