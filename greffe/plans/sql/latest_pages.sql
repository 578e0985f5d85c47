-- Each enterprise's latest capture that holds a page.
SELECT enterprise, capture_id FROM registry_page WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY enterprise ORDER BY fetched_at DESC, capture_id DESC) = 1
