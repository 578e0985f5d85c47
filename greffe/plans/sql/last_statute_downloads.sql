-- The latest download of each statute path, and how many there were.
SELECT d.target_path AS path, download_id, status_code, verdict,
    count(DISTINCT download_id) OVER (PARTITION BY path) AS n_attempts
FROM download d JOIN document_response_gate USING (download_id)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, download_id DESC) = 1
