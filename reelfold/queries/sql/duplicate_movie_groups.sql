-- The smallest movie that each movie can reach through shared ids or titles.
-- uses: dim_movies, match_candidates
WITH RECURSIVE traits(movie_id, trait) AS (
    SELECT movie_id, 'tconst ' || tconst FROM dim_movies
    UNION ALL SELECT movie_id, 'tmdb ' || nullif(tmdb_id, '') FROM dim_movies
    UNION ALL SELECT movie_id, release_year || ' ' || nullif(title_key, '') FROM match_candidates
), reachable(movie_id, origin) AS (
    SELECT movie_id, movie_id FROM dim_movies
    UNION
    SELECT far.movie_id, origin
    FROM reachable JOIN traits AS near USING (movie_id) JOIN traits AS far USING (trait)
    WHERE far.movie_id > origin
)
SELECT movie_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY movie_id
