-- The rating statistics of each rated catalog movie.
-- uses: dim_movies, rating_stats
SELECT movie_id, title, rating_stats.* EXCLUDE (movie_id, last_rated_at)
FROM dim_movies JOIN rating_stats USING (movie_id)
