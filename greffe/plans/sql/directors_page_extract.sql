WITH opened AS (
    SELECT * FROM page_rows
    QUALIFY place > min(place) FILTER (contains(heading, 'Fonctions')) OVER (PARTITION BY capture_id)
), section AS (
    SELECT * FROM opened
    QUALIFY count(*) FILTER (NOT contains(heading, 'Fonctions')) OVER (PARTITION BY capture_id ORDER BY place) = 0
)
SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY place)::INT AS position, enterprise,
    regexp_extract(cells[2], '^([^,]*?)[\s\pZ]*(,|$)', 1) AS nom,
    regexp_extract(cells[2], '(?s),[\s\pZ]*(.*)', 1) AS prenom, cells[1] AS fonction, cells[3] AS depuis
FROM section JOIN (SELECT DISTINCT capture_id, enterprise FROM registry_page) USING (capture_id)
WHERE heading IS NULL AND len(cells) = 3
