-- The table elements of each saved page, with their extent, depth and text. This holds for pages
-- that close their table tags and use only numeric or common named character references.
WITH tokens AS (
    SELECT page_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS spot
    FROM (SELECT page_id,
                 regexp_extract_all(html, '(?is)<!--.*?-->|<script.*?</script>|<[^>]*>|[^<]+') AS pieces
          FROM gross_pages)
), tags AS (
    SELECT *, lower(regexp_extract(token, '^</?(\w+)', 1)) AS tag, token NOT LIKE '</%' AS opens
    FROM tokens WHERE regexp_matches(token, '(?i)^</?(table|caption|tr|th|td)\b')
), nested AS (
    SELECT *, sum(if(opens, 1, -1)) OVER (PARTITION BY page_id ORDER BY spot) + if(opens, 0, 1) AS depth
    FROM tags
), elements AS (
    SELECT *, lead(spot) OVER (PARTITION BY page_id, depth ORDER BY spot) AS end_spot
    FROM nested QUALIFY opens
), decoded AS (
    SELECT page_id, spot, array_to_string(list_transform(
               regexp_extract_all(if(token LIKE '<%', '', token), '&#?\w+;|[^&]+|&'),
               lambda piece: CASE
                   WHEN regexp_full_match(piece, '&#([0-9]+|x[0-9a-fA-F]+);')
                       THEN chr(('0' || piece[3:-2])::INT)
                   ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                      '&apos;': '''', '&nbsp;': chr(160), '&dagger;': '†',
                                      '&Dagger;': '‡', '&ndash;': '–', '&mdash;': '—'}[piece], piece)
                   END), '') AS run
    FROM tokens
), runs AS (
    SELECT page_id, spot,
           regexp_replace(run, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
    FROM decoded WHERE stripped <> ''
), texts AS (
    SELECT page_id, start_spot, string_agg(stripped, ' ' ORDER BY spot) AS text
    FROM (SELECT page_id, spot AS start_spot, unnest(range(elements.spot, end_spot)) AS spot
          FROM elements WHERE tag IN ('caption', 'th', 'td'))
    JOIN runs USING (page_id, spot)
    GROUP BY ALL
)
SELECT child.page_id, child.spot, child.end_spot, child.tag, child.token,
       parent.spot AS parent_spot, ifnull(text, '') AS text
FROM elements AS child
ASOF LEFT JOIN (SELECT page_id, spot, depth + 1 AS child_depth FROM elements) AS parent
    ON child.page_id = parent.page_id AND child.depth = parent.child_depth AND child.spot > parent.spot
LEFT JOIN texts ON texts.page_id = child.page_id AND texts.start_spot = child.spot
