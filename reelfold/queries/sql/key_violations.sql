-- Missing and repeated keys. A key is null if any of its parts is.
-- uses: dim_movies
WITH keyed(check_name, key) AS (
    SELECT 'ratings', user_id || '/' || movie_id FROM ratings
    UNION ALL SELECT 'movies', movie_id::VARCHAR FROM movies
    UNION ALL SELECT 'links', movie_id::VARCHAR FROM links
    UNION ALL SELECT 'title_basics', tconst FROM title_basics
    UNION ALL SELECT 'title_ratings', tconst FROM title_ratings
    UNION ALL SELECT 'title_rating_updates', epoch_us(snapshot_at) || '/' || tconst
              FROM title_rating_updates
    UNION ALL SELECT 'dim_movies', movie_id::VARCHAR FROM dim_movies
    UNION ALL SELECT 'dim_movies_tconst', tconst FROM dim_movies
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY check_name, key) AS copy_no FROM keyed
)
SELECT check_name, count(copy_no) AS row_count, count(copy_no) - count(key) AS null_key_rows,
       count(key) FILTER (copy_no = 2) AS repeated_keys,
       count(key) FILTER (copy_no > 1) AS surplus_rows,
       count(copy_no) = count(DISTINCT key) AS passed
FROM unnest(['ratings', 'movies', 'links', 'title_basics', 'title_ratings',
             'title_rating_updates', 'dim_movies', 'dim_movies_tconst']) AS checks(check_name)
LEFT JOIN numbered USING (check_name)
GROUP BY check_name
