-- Each user's activity, and the crowd's mean for the same movies.
-- uses: fact_ratings
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS average_rating, avg(movie_mean) AS crowd_average,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM fact_ratings)
GROUP BY user_id
