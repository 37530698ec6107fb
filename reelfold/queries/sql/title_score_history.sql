-- One row per run of equal scores of a title.
WITH observed AS (
    SELECT DISTINCT ON (tconst, snapshot_at) * FROM title_rating_updates
    ORDER BY tconst, snapshot_at, num_votes DESC NULLS LAST, average_rating DESC NULLS LAST
), changes AS (
    SELECT * FROM observed
    WINDOW timeline AS (PARTITION BY tconst ORDER BY snapshot_at)
    QUALIFY row_number() OVER timeline = 1
         OR average_rating IS DISTINCT FROM lag(average_rating) OVER timeline
         OR num_votes IS DISTINCT FROM lag(num_votes) OVER timeline
)
SELECT tconst, (row_number() OVER versions)::INT AS version_no, average_rating, num_votes,
       snapshot_at AS valid_from, lead(snapshot_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY tconst ORDER BY snapshot_at)
