SELECT enterprise_number, d.* EXCLUDE (entity_number)
FROM enterprise LEFT JOIN denomination d ON entity_number = enterprise_number AND type_of_denomination = '001'
