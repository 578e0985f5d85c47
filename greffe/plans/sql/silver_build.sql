SELECT enterprise_number, n.status, status_label, type_of_enterprise, n.juridical_form, juridical_form_label,
    day AS start_date,
    list_filter(denominations, lambda d: d.type_of_denomination = '001') AS denominations,
    list_filter(addresses, lambda a: a.type_of_address = 'REGO') AS addresses,
    coalesce(kept, []) AS activities, contacts, coalesce(units, []) AS establishments
FROM entity_nest n
JOIN entity_labels USING (enterprise_number)
LEFT JOIN register_dates ON text = n.start_date
LEFT JOIN (
    SELECT entity_number AS enterprise_number,
        list(struct_pack(nace_version, nace_code, classification, nace_label) ORDER BY src_pos) AS kept
    FROM activity_labels SEMI JOIN activity_dedup USING (src_pos)
    GROUP BY entity_number
) USING (enterprise_number)
LEFT JOIN (
    SELECT enterprise_number, list(struct_pack(establishment_number, start_date := day) ORDER BY src_pos) AS units
    FROM establishment LEFT JOIN register_dates ON text = start_date
    GROUP BY enterprise_number
) USING (enterprise_number)
