SELECT enterprise, if(directors IS NULL, 'never_fetched', 'empty') AS reason,
    count(DISTINCT page.capture_id) AS n_captures, max(fetched_at) AS last_fetched_at
FROM directors_update LEFT JOIN registry_page page USING (enterprise)
WHERE coalesce(len(directors), 0) = 0
GROUP BY enterprise, reason
