SELECT domain, code, label, count(used) AS n_uses
FROM code_labels FULL JOIN (
    SELECT 'Status' AS domain, status AS code, true AS used FROM enterprise
    UNION ALL SELECT 'JuridicalForm', juridical_form, true FROM enterprise
    UNION ALL SELECT 'Nace', nace_code, true FROM activity
) USING (domain, code)
WHERE code IS NOT NULL
GROUP BY domain, code, label
