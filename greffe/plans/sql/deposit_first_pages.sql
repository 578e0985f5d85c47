-- The listing with which the filing collector starts on each company.
SELECT enterprise, response_id, status_code AS listing_code, json_type(listing, '$.content') = 'ARRAY' AS has_content
FROM json_responses WHERE service = 'deposits' AND page_offset = 0
QUALIFY row_number() OVER (PARTITION BY enterprise ORDER BY fetched_at DESC, response_id DESC) = 1
