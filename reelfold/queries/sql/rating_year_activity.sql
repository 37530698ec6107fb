-- Ratings, users, movies and new users per rating year.
-- uses: fact_ratings
SELECT rating_year, count(*) AS rating_count, avg(rating) AS average_rating,
       count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT user_id) FILTER (rating_year = first_year) AS new_user_count
FROM (SELECT *, min(rating_year) OVER (PARTITION BY user_id) AS first_year FROM fact_ratings)
GROUP BY rating_year
