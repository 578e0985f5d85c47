-- The list of directors of every capture that holds a page.
SELECT enterprise, capture_id, fetched_at, coalesce(entries, []) AS directors
FROM (SELECT DISTINCT enterprise, capture_id, fetched_at FROM registry_page WHERE html IS NOT NULL)
LEFT JOIN (
    SELECT capture_id, list(struct_pack(nom, prenom, fonction, depuis) ORDER BY position) AS entries
    FROM directors_page_extract GROUP BY capture_id
) USING (capture_id)
