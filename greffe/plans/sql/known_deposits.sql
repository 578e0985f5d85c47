-- Each company's deposits once, as last seen.
SELECT * FROM deposit_listing_parse WHERE deposit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY enterprise, deposit_id ORDER BY fetched_at DESC, response_id DESC,
    position DESC) = 1
