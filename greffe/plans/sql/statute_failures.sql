-- The first failed request of the statute collector for each company.
SELECT * FROM (
    SELECT enterprise, 0 AS phase, page_offset AS step, response_id AS request_id, status_code, enterprise AS target
    FROM statute_pages
    WHERE coalesce(status_code, 400) >= 400 OR (contains(content_type, 'application/json') AND listing IS NULL)
    UNION ALL
    SELECT enterprise, 1, position, download_id, status_code, path
    FROM statute_done_filter
    JOIN statute_manifest USING (enterprise, position)
    JOIN last_statute_downloads USING (path)
    WHERE local_pdf IS NULL AND (status_code IS NULL OR (status_code >= 400 AND status_code != 404))
)
QUALIFY row_number() OVER (PARTITION BY enterprise ORDER BY phase, step) = 1
