WITH steps AS (
    SELECT enterprise, capture_id, fetched_at,
        lag(capture_id) OVER (PARTITION BY enterprise ORDER BY fetched_at, capture_id) AS earlier
    FROM profile_page_extract WHERE enterprise_number IS NOT NULL
    QUALIFY earlier IS NOT NULL
), mandates AS (
    SELECT DISTINCT capture_id AS shown_in, lower(nom) AS nom, lower(prenom) AS prenom,
        fonction FROM directors_page_extract
)
SELECT enterprise, capture_id, fetched_at, nom, prenom, fonction,
    if(min(shown_in) = capture_id, 'joined', 'left') AS change
FROM (SELECT *, unnest([capture_id, earlier]) AS shown_in FROM steps) JOIN mandates USING (shown_in)
GROUP BY enterprise, capture_id, fetched_at, nom, prenom, fonction
HAVING count(*) = 1
