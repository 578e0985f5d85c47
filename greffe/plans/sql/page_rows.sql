-- Each table row of each page, with its first heading and the texts of its cells. This covers pages whose
-- rows, cells and headings are closed in order or by the end of the page, and the entities listed below.
WITH pieces AS (
    SELECT capture_id, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script.*?(</script>|$)', '<>', 'g'), '<[^>]*>|[^<]+') AS parts
    FROM (SELECT DISTINCT capture_id, html FROM registry_page)
), tokens AS (
    SELECT capture_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place FROM pieces
), fragments AS (
    SELECT capture_id, place, regexp_replace(array_to_string(list_transform(
        regexp_extract_all(token, '&#?\w+;|[^&]+|&'), lambda piece: CASE
            WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INT)
            WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
            ELSE coalesce(MAP {'&nbsp;': chr(160), '&eacute;': 'é', '&amp;': '&', '&quot;': '"', '&lt;': '<',
                '&gt;': '>'}[piece], piece)
        END), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS fragment
    FROM tokens WHERE token NOT LIKE '<%'
), tags AS (
    SELECT capture_id, place, lower(regexp_extract(token, '(?i)^</?(tr|td|h2)[\s>]', 1)) AS tag,
        token LIKE '</%' AS closes
    FROM tokens WHERE tag != ''
), nested AS (
    SELECT *, sum(if(closes, -1, 1)) OVER (PARTITION BY capture_id, tag ORDER BY place) + closes::INT AS depth FROM tags
), elements AS (
    SELECT capture_id, tag, place AS opened,
        lead(place, 1, 1000000000) OVER (PARTITION BY capture_id, tag, depth ORDER BY place) AS closed
    FROM nested QUALIFY NOT closes
), contents AS (
    SELECT e.capture_id, tag, opened, coalesce(string_agg(nullif(fragment, ''), ' ' ORDER BY place), '') AS content
    FROM elements e LEFT JOIN fragments f ON f.capture_id = e.capture_id AND place BETWEEN opened AND closed
    WHERE tag != 'tr' GROUP BY ALL
)
SELECT r.capture_id, r.opened AS place, first(content ORDER BY c.opened) FILTER (c.tag = 'h2') AS heading,
    list(content ORDER BY c.opened) FILTER (c.tag = 'td') AS cells
FROM elements r JOIN contents c ON c.capture_id = r.capture_id AND c.opened BETWEEN r.opened AND r.closed
WHERE r.tag = 'tr' GROUP BY r.capture_id, r.opened
