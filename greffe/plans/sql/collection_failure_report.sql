WITH failures AS (
    SELECT 'filings' AS collector, enterprise, 'listing' AS source, response_id AS request_id,
        listing_code AS status_code, enterprise AS target
    FROM deposit_first_pages WHERE (listing_code < 400 AND has_content) IS NOT TRUE
    UNION ALL
    (SELECT 'filings', enterprise, 'download', download_id, status_code, path
     FROM filing_requests WHERE status_code >= 400
     QUALIFY row_number() OVER (PARTITION BY enterprise ORDER BY rank, is_csv) = 1)
    UNION ALL
    SELECT 'statutes', enterprise, if(phase = 0, 'listing', 'download'), request_id, status_code, target
    FROM statute_failures
)
SELECT collector, enterprise_number,
    CASE status_code WHEN 400 THEN 'no_data' WHEN 429 THEN 'pending' ELSE 'error' END AS status,
    source, request_id, status_code, target,
    source || ' of ' || target || CASE WHEN status_code IS NULL THEN ' got no answer'
        WHEN status_code < 400 THEN ' gave an unreadable body'
        WHEN status_code NOT IN (400, 429) THEN ' failed with status ' || status_code END AS error
FROM failures JOIN sector_cohort ON enterprise = replace(enterprise_number, '.', '')
