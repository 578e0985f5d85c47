-- The latest usable download of each filing path, with the keys that the path gives.
SELECT target_path AS path,
    nullif(regexp_extract(path, '^csv/([0-9]{10})/', 1), '') AS enterprise,
    try_cast(regexp_extract(path, '^csv/[^/]*/([0-9]{4})_', 1) AS INT) AS fiscal_year,
    regexp_extract_all(path, '^csv/[^/]*/[^_]*_(.*)\.csv$', 1)[1] AS reference,
    download_id, count(DISTINCT download_id) OVER (PARTITION BY target_path) AS n_versions, csv_text
FROM download
WHERE kind = 'filing_csv' AND status_code < 400 AND csv_text IS NOT NULL
    AND regexp_full_match(target_path, 'csv(/[A-Za-z0-9][A-Za-z0-9._-]*){2}\.csv')
QUALIFY row_number() OVER (PARTITION BY target_path ORDER BY fetched_at DESC, download_id DESC) = 1
