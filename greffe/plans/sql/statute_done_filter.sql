SELECT *, enterprise || '_' || coalesce(replace(deed_date, '-', ''), 'unknown') || '_' || document_id || '.pdf' AS path
FROM statute_pages_merge WHERE document_status = 'DONE'
