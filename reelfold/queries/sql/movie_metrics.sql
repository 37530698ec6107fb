-- The dimension beside each movie's rating statistics.
-- uses: dim_movies, rating_stats
SELECT * EXCLUDE (last_rated_at) FROM dim_movies LEFT JOIN rating_stats USING (movie_id)
