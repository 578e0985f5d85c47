SELECT enterprise_number, status, s.label AS status_label, juridical_form, f.label AS juridical_form_label
FROM enterprise
LEFT JOIN code_labels s ON s.domain = 'Status' AND s.code = status
LEFT JOIN code_labels f ON f.domain = 'JuridicalForm' AND f.code = juridical_form
