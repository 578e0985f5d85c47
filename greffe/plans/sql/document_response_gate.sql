SELECT DISTINCT download_id, target_path, coalesce(octet_length(pdf_bytes), 0) AS n_bytes,
    CASE WHEN status_code = 404 THEN 'missing' WHEN coalesce(status_code, 400) >= 400 THEN 'error'
         WHEN NOT contains(coalesce(content_type, ''), 'pdf') AND n_bytes < 1000 THEN 'rejected'
         ELSE 'accepted' END AS verdict
FROM download WHERE kind = 'statute_pdf'
