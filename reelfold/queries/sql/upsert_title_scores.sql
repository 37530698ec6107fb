-- Each title's newest score, and how it compares with the first download.
WITH newest AS (
    SELECT DISTINCT ON (tconst) *
    FROM (SELECT * FROM title_rating_updates UNION ALL SELECT *, NULL FROM title_ratings)
    ORDER BY tconst, snapshot_at DESC NULLS LAST, num_votes DESC NULLS LAST, average_rating DESC NULLS LAST
)
SELECT newest.*,
       CASE WHEN original.tconst IS NULL THEN 'inserted'
            WHEN original.average_rating IS DISTINCT FROM newest.average_rating
              OR original.num_votes IS DISTINCT FROM newest.num_votes THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM newest LEFT JOIN title_ratings AS original ON original.tconst = newest.tconst
