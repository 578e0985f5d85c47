-- The name that profiles show for each registered company, under its undotted number.
SELECT replace(enterprise_number, '.', '') AS enterprise, name FROM company_traits
WHERE enterprise_number = enterprise[1:4] || '.' || enterprise[5:7] || '.' || enterprise[8:]
