SELECT activity.*, label AS nace_label
FROM activity LEFT JOIN code_labels ON domain = 'Nace' AND code = nace_code
