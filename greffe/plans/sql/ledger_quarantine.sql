SELECT *,
    CASE WHEN enterprise IS NULL OR enterprise = '' THEN 'no_enterprise'
         WHEN fiscal_year IS NULL OR fiscal_year = 0 THEN 'no_year'
         WHEN code IS NULL OR code = '' THEN 'no_code'
         WHEN code LIKE ' %' OR code LIKE '% ' THEN 'padded_code'
         WHEN regexp_matches(code, '^[0-9]')
             AND coalesce(raw_value, '') NOT IN (SELECT raw_value FROM amount_parse WHERE amount IS NOT NULL)
             THEN 'bad_amount'
         WHEN line_no > min(line_no) OVER (PARTITION BY enterprise, fiscal_year, reference, code)
             THEN 'repeated_code' END AS reason
FROM ledger
QUALIFY reason IS NOT NULL
