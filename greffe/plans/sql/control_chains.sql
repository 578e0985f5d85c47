WITH RECURSIVE direct AS (
    SELECT DISTINCT enterprise, replace(nom, '.', '') AS holder FROM director_name_split
    WHERE regexp_full_match(nom, '[0-9]{4}\.[0-9]{3}\.[0-9]{3}') AND holder != enterprise
), chains(enterprise, holder, depth) USING KEY (enterprise, holder) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT DISTINCT below.enterprise, above.holder, depth + 1
    FROM chains below JOIN direct above ON above.enterprise = below.holder
    WHERE below.enterprise != above.holder AND NOT EXISTS (
        SELECT 1 FROM recurring.chains known WHERE known.enterprise = below.enterprise AND known.holder = above.holder)
)
SELECT *, holder NOT IN (SELECT enterprise FROM direct) AS is_top FROM chains
