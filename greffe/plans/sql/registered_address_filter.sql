SELECT enterprise_number, a.* EXCLUDE (entity_number)
FROM enterprise LEFT JOIN address a ON entity_number = enterprise_number AND type_of_address = 'REGO'
