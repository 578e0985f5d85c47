WITH RECURSIVE reached(enterprise, hops, nearest_stopped) USING KEY (enterprise) AS (
    SELECT DISTINCT enterprise, 0, enterprise FROM board_seats WHERE status = 'ST'
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_stopped) FROM reached JOIN board_links ON a = enterprise
    WHERE b NOT IN (SELECT enterprise FROM recurring.reached) GROUP BY b
)
SELECT * FROM (SELECT DISTINCT enterprise FROM board_seats) LEFT JOIN reached USING (enterprise)
