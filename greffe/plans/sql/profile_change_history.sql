WITH runs AS (
    SELECT enterprise, status, name, address, min(fetched_at) AS valid_from, min(place) AS place, count(*) AS n_captures
    FROM (
        SELECT *, row_number() OVER (PARTITION BY enterprise ORDER BY fetched_at, capture_id) AS place,
            place - row_number() OVER (PARTITION BY enterprise, status, name, address ORDER BY fetched_at, capture_id)
                AS run
        FROM profile_page_extract WHERE name IS NOT NULL
    )
    GROUP BY enterprise, status, name, address, run
)
SELECT enterprise, (row_number() OVER in_order)::INT AS version, status, name, address, valid_from,
    lead(valid_from) OVER in_order AS valid_to, n_captures
FROM runs
WINDOW in_order AS (PARTITION BY enterprise ORDER BY place)
