-- Movies and ratings by the step at which they miss an outside score.
-- uses: dim_movies, rating_stats
WITH checked AS (
    SELECT movielens_rating_count AS given,
           CASE WHEN dim_movies.movie_id IS NULL THEN 'unknown_movie'
                WHEN dim_movies.movie_id NOT IN (SELECT movie_id FROM links) THEN 'no_link'
                WHEN tconst IS NULL THEN 'no_imdb_id'
                WHEN tconst NOT IN (SELECT tconst FROM title_ratings) THEN 'no_title_rating'
                WHEN imdb_average_rating IS NULL THEN 'no_score'
                ELSE 'scored' END AS reached
    FROM dim_movies FULL JOIN rating_stats ON dim_movies.movie_id = rating_stats.movie_id
)
SELECT stage, count(reached) AS movie_count, ifnull(sum(given), 0)::BIGINT AS rating_count
FROM unnest(['unknown_movie', 'no_link', 'no_imdb_id', 'no_title_rating', 'no_score', 'scored'])
    AS stages(stage)
LEFT JOIN checked ON reached = stage
GROUP BY stage
