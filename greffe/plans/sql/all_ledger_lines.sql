-- The lines of the ledger and of the downloaded filings that have usable keys, with their exact amounts.
SELECT *,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(replace(raw_value, ',', '.') AS DECIMAL(20, 2)) END AS amount
FROM (SELECT 'ledger' AS origin, * FROM ledger UNION ALL BY NAME SELECT 'files' AS origin, * FROM ledger_csv_scan)
WHERE enterprise != '' AND fiscal_year != 0
