WITH RECURSIVE reached AS (
    SELECT a AS enterprise, a AS origin FROM board_links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN board_links ON a = enterprise
)
SELECT enterprise, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY enterprise
