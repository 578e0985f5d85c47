SELECT z.folded AS zipcode, s.folded AS street, h.folded AS house_number,
    count(DISTINCT enterprise_number) AS n_enterprises,
    count(DISTINCT enterprise_number) FILTER (status = 'ST') AS n_stopped,
    min(enterprise_number) AS first_enterprise
FROM address a
JOIN enterprise ON enterprise_number = entity_number
JOIN folded_texts z ON z.text = a.zipcode
JOIN folded_texts s ON s.text = a.street
JOIN folded_texts h ON h.text = a.house_number
WHERE type_of_address = 'REGO' AND '' NOT IN (z.folded, s.folded, h.folded)
GROUP BY ALL HAVING n_enterprises >= 5
