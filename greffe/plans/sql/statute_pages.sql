-- The pages that a collector visits, found by paging one step at a time.
WITH RECURSIVE captured AS (
    SELECT *, coalesce(CASE WHEN status_code < 400 AND contains(content_type, 'application/json')
        THEN listing -> '$.statutes[*]' END, []) AS deeds
    FROM json_responses WHERE service = 'statutes'
    QUALIFY row_number() OVER (PARTITION BY enterprise, page_offset ORDER BY fetched_at DESC, response_id DESC) = 1
), visited AS (
    SELECT *, len(deeds) AS taken FROM captured WHERE page_offset = 0
    UNION ALL
    SELECT page.*, visited.taken + len(page.deeds)
    FROM visited JOIN captured page ON page.enterprise = visited.enterprise AND page.page_offset = visited.page_offset
        + 20
    WHERE len(visited.deeds) > 0 AND visited.taken < try_cast(visited.listing ->> 'totalItems' AS DOUBLE)
)
SELECT * FROM visited
