SELECT * EXCLUDE (src_pos) FROM enterprise
WHERE enterprise_number IN (SELECT enterprise_number FROM cohort_exclusion_reasons WHERE reason = 'selected')
