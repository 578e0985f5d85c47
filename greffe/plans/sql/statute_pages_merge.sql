SELECT enterprise, row_number() OVER (PARTITION BY enterprise ORDER BY page_offset, place)::INT AS position,
    page_offset,
    deed ->> 'documentId' AS document_id, deed ->> 'deedDate' AS deed_date,
    deed ->> 'documentStatus' AS document_status, deed ->> 'documentTitle' AS document_title
FROM (SELECT enterprise, page_offset, unnest(deeds) AS deed, generate_subscripts(deeds, 1) AS place FROM statute_pages)
