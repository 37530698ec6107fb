-- The components of documents that share 85% of their four-word shingles.
-- uses: numbered_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, translate(
        string_agg(word, ' ') OVER next_four,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM numbered_words
    WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place + 3 <= n_words OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), similar_pairs AS (
    SELECT a.doc_id, b.doc_id AS other, 2 * count(*) = a.size + b.size AS same_set
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, p.other FROM reached r JOIN similar_pairs p ON p.doc_id = r.other
)
SELECT doc_id,
       (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM similar_pairs p WHERE p.doc_id = d.doc_id AND same_set),
                doc_id) AS class_id
FROM documents d
