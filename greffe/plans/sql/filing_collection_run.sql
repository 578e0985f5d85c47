WITH runs AS (
    SELECT enterprise, first(status_code ORDER BY rank, is_csv) FILTER (status_code >= 400) AS document_code,
        count(*) FILTER (obtained AND NOT is_csv) AS pdfs, count(*) FILTER (obtained AND is_csv) AS csvs,
        bool_or(is_csv AND array_to_string(regexp_split_to_array(csv_text, '\r?\n')[2:], '') != '') AS has_figures
    FROM filing_requests GROUP BY enterprise
), ended AS (
    SELECT *, if(listing_code >= 400, listing_code, document_code) AS failed_code
    FROM deposit_first_pages LEFT JOIN runs USING (enterprise)
)
SELECT enterprise_number,
    CASE WHEN enterprise IS NULL OR failed_code = 429 THEN 'pending' WHEN failed_code = 400 THEN 'no_data'
         WHEN failed_code IS NOT NULL OR listing_code IS NULL OR has_content IS NOT TRUE THEN 'error'
         WHEN has_figures THEN 'done' ELSE 'no_data' END AS status,
    failed_code, coalesce(pdfs, 0)::INT AS n_pdfs, coalesce(csvs, 0)::INT AS n_csvs
FROM sector_cohort LEFT JOIN ended ON enterprise = replace(enterprise_number, '.', '')
