SELECT enterprise, position, document_id, deed_date, document_title, stored.path AS local_pdf, n_bytes
FROM statute_done_filter deed
LEFT JOIN document_archive_write stored ON stored.kind = 'statute_pdf' AND stored.path = deed.path
