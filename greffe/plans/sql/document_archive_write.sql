SELECT kind, target_path AS path, download_id, coalesce(octet_length(pdf_bytes), 0) AS n_bytes,
    sha256(coalesce(pdf_bytes, ''::BLOB)) AS sha256
FROM download
WHERE (kind = 'filing_pdf' AND status_code < 400)
    OR download_id IN (SELECT download_id FROM document_response_gate WHERE verdict = 'accepted')
QUALIFY row_number() OVER (PARTITION BY kind, path ORDER BY fetched_at, download_id)
    = if(kind = 'statute_pdf', 1, count(*) OVER (PARTITION BY kind, path))
