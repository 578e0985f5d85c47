-- The answered document requests of each company with a usable listing, and whether each came before any failure.
SELECT *, max(status_code) OVER (PARTITION BY enterprise ORDER BY rank, is_csv) < 400 AS obtained
FROM (SELECT enterprise, rank, unnest([pdf_path, csv_path]) AS path, unnest([false, true]) AS is_csv
      FROM deposit_fetch_plan)
JOIN (
    SELECT target_path AS path, download_id, status_code, csv_text FROM download
    QUALIFY row_number() OVER (PARTITION BY target_path ORDER BY fetched_at DESC, download_id DESC) = 1
) USING (path)
JOIN deposit_first_pages USING (enterprise)
WHERE status_code IS NOT NULL AND listing_code < 400 AND has_content
