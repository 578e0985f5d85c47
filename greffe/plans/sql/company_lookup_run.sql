WITH pages AS (
    SELECT *, fetched_at >= '2026-05-01' AS is_recent FROM page_boards
    QUALIFY row_number() OVER (PARTITION BY enterprise, is_recent ORDER BY fetched_at DESC, capture_id DESC) = 1
), companies AS (
    SELECT enterprise,
        CASE WHEN len(earlier.directors) > 0 THEN 'stored' WHEN recent.capture_id IS NOT NULL THEN 'fetched'
             ELSE 'unavailable' END AS state,
        coalesce(name, '') AS name, fiscal_year, chiffre_affaires, resultat_net, roe,
        if(state = 'fetched', recent.capture_id, earlier.capture_id) AS capture_id,
        if(state = 'fetched', recent.directors, earlier.directors) AS directors
    FROM latest_exercice
    LEFT JOIN profile_names USING (enterprise)
    LEFT JOIN (SELECT * FROM pages WHERE NOT is_recent) earlier USING (enterprise)
    LEFT JOIN (SELECT * FROM pages WHERE is_recent) recent USING (enterprise)
)
SELECT * REPLACE (coalesce(state, 'unknown') AS state)
FROM (
    SELECT DISTINCT enterprise_number AS request, regexp_replace(enterprise_number, '[^0-9]', '', 'g') AS enterprise
    FROM fetch_outcome
)
LEFT JOIN companies USING (enterprise)
