-- What each silver record lists first.
SELECT enterprise_number, status, start_date, denominations[1].denomination AS name, addresses[1].zipcode AS zipcode,
    CASE WHEN regexp_full_match(zipcode, '[0-9]{4}') THEN zipcode[1] ELSE 'unknown' END AS zone,
    list_filter(activities, lambda a: a.classification = 'MAIN' AND regexp_full_match(a.nace_code, '[0-9]{5}'))[1]
        .nace_code AS main_nace,
    coalesce(main_nace[1:2], 'unknown') AS division,
    enterprise_number IN (SELECT enterprise_number FROM sector_cohort) AS in_cohort
FROM silver_build
