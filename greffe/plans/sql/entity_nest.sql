SELECT e.* EXCLUDE (src_pos),
    coalesce((SELECT list(struct_pack(lang, type_of_denomination, denomination := c.denomination) ORDER BY c.src_pos)
              FROM denomination c WHERE entity_number = e.enterprise_number), []) AS denominations,
    coalesce((SELECT list(struct_pack(type_of_address, zipcode, municipality, street, house_number) ORDER BY c.src_pos)
              FROM address c WHERE entity_number = e.enterprise_number), []) AS addresses,
    coalesce((SELECT list(struct_pack(nace_version, nace_code, classification) ORDER BY c.src_pos)
              FROM activity c WHERE entity_number = e.enterprise_number), []) AS activities,
    coalesce((SELECT list(struct_pack(contact_type, contact_value) ORDER BY c.src_pos)
              FROM contact c WHERE entity_number = e.enterprise_number), []) AS contacts,
    coalesce((SELECT list(struct_pack(establishment_number, start_date := c.start_date) ORDER BY c.src_pos)
              FROM establishment c WHERE c.enterprise_number = e.enterprise_number), []) AS establishments
FROM enterprise e
