SELECT kind, path,
    CASE WHEN enterprise IS NULL THEN 'unwanted' WHEN n_bytes IS NULL THEN 'missing' ELSE 'archived' END AS state,
    enterprise, n_bytes, coalesce(n_attempts, 0) AS n_recent_attempts
FROM (SELECT kind, path, min(enterprise) AS enterprise FROM archive_paths GROUP BY kind, path)
FULL JOIN (
    SELECT kind, path, n_bytes FROM document_archive_write
    UNION ALL SELECT 'filing_csv', path, n_bytes FROM filing_archive_write
) USING (kind, path)
LEFT JOIN (
    SELECT kind, target_path AS path, count(DISTINCT download_id) AS n_attempts
    FROM download WHERE fetched_at >= '2026-07-15' GROUP BY kind, target_path
) USING (kind, path)
