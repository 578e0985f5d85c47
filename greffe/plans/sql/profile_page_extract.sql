WITH fields AS (
    SELECT capture_id, place, cells[1] AS label, cells[-1] AS value
    FROM page_rows WHERE heading IS NULL AND len(cells) >= 2 AND NOT contains(value, 'Pas de données')
    QUALIFY count(*) FILTER (label = 'Nombre d''unités d''établissement (UE):')
        OVER (PARTITION BY capture_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), labelled AS (
    SELECT capture_id, map_from_entries(list((label, value))) AS field
    FROM (SELECT capture_id, label, arg_max(value, place) AS value FROM fields GROUP BY capture_id, label)
    GROUP BY capture_id
)
SELECT capture_id, enterprise, fetched_at, field['Numéro d''entreprise:'] AS enterprise_number,
    field['Statut:'] AS status, field['Situation juridique:'] AS legal_situation,
    field['Date de début:'] AS start_date, field['Dénomination:'] AS name, field['Adresse du siège:'] AS address,
    field['Numéro de téléphone:'] AS phone, field['Numéro de fax:'] AS fax, field['E-mail:'] AS email,
    field['Adresse web:'] AS website, field['Type d''entité:'] AS entity_type, field['Forme légale:'] AS legal_form,
    field['Nombre d''unités d''établissement (UE):'] AS establishment_count
FROM (SELECT DISTINCT capture_id, enterprise, fetched_at FROM registry_page WHERE html IS NOT NULL)
LEFT JOIN labelled USING (capture_id)
