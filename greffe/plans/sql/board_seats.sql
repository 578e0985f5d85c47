-- Each person and enterprise on current boards, with the person's roles there and the enterprise's status.
SELECT lower(nom || ', ' || prenom) AS person, d.enterprise, status, count(DISTINCT fonction) AS n_roles
FROM director_name_split d
LEFT JOIN enterprise e ON enterprise_number = d.enterprise[1:4] || '.' || d.enterprise[5:7] || '.' || d.enterprise[8:]
WHERE nom != '' AND prenom != ''
GROUP BY ALL
