SELECT path, enterprise, deed.document_id, coalesce(n_attempts, 0) AS n_attempts,
    coalesce(verdict, 'never_tried') AS last_verdict
FROM statute_done_filter deed
JOIN statute_manifest USING (enterprise, position)
LEFT JOIN last_statute_downloads USING (path)
WHERE path IS NOT NULL AND local_pdf IS NULL
QUALIFY row_number() OVER (PARTITION BY path ORDER BY enterprise, position) = 1
