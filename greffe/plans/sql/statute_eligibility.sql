SELECT enterprise_number, status, juridical_form,
    (status = 'AC' AND coalesce(juridical_form, '') NOT IN ('009', '017', '018', '025', '026', '027', '051', '052'))
        IS TRUE AS needs_check
FROM enterprise
