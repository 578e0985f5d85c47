SELECT enterprise_number, list_sort(list(DISTINCT a.nace_code)) AS lodging_codes,
    CASE WHEN status IS DISTINCT FROM 'AC' THEN 'not_active'
         WHEN type_of_enterprise IS DISTINCT FROM '2' THEN 'not_legal_person'
         WHEN juridical_form IN ('110', '114', '116', '117', '301', '302', '303', '310', '320', '330', '340',
             '350', '400', '411', '412', '413', '414', '415', '416', '417', '418', '419', '420') THEN 'excluded_form'
         WHEN count(*) FILTER (a.classification = 'MAIN') = 0 THEN 'secondary_only'
         WHEN count(*) FILTER (kept.classification = 'MAIN') = 0 THEN 'hidden_main'
         ELSE 'selected' END AS reason
FROM enterprise
JOIN activity a ON a.entity_number = enterprise_number
LEFT JOIN activity_dedup kept ON kept.src_pos = a.src_pos
WHERE a.nace_code IN ('55100', '55201', '55202', '55203', '55204', '55209', '55300', '55400', '55900')
GROUP BY enterprise_number, status, type_of_enterprise, juridical_form
