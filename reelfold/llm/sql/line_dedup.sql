-- Each document without the lines that share 80% of their distinct words with an earlier line.
WITH lines AS (
    SELECT doc_id, text IS NOT NULL AS has_text,
           unnest(parts) AS content, generate_subscripts(parts, 1)::INT - 1 AS line
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), members AS (
    SELECT doc_id, line, unnest(words) AS word, len(words) AS size
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(content), '[^\x20\x09-\x0D]+')) AS words
          FROM lines)
), later AS (
    SELECT DISTINCT a.doc_id, a.line, true AS goes
    FROM members a JOIN members b ON a.word = b.word AND (b.doc_id, b.line) < (a.doc_id, a.line)
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, a.line, a.size, b.doc_id, b.line, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id, count(goes) AS n_removed,
       coalesce(list(line ORDER BY line) FILTER (goes), []) AS removed_lines,
       CASE WHEN bool_and(has_text)
            THEN coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (goes IS NULL), '')
       END AS text
FROM lines LEFT JOIN later USING (doc_id, line)
GROUP BY doc_id
