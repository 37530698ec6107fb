-- Each user's current rating of each movie.
-- uses: fact_ratings
SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating, rating_timestamp
FROM fact_ratings
ORDER BY user_id, movie_id, rating_timestamp DESC, rating DESC
