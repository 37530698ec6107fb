-- Count, mean, deviation and latest time of each rated movie.
-- uses: fact_ratings
SELECT movie_id, count(*) AS movielens_rating_count, avg(rating) AS movielens_average_rating,
       stddev_samp(rating) AS movielens_rating_stddev, max(rated_at) AS last_rated_at
FROM fact_ratings
GROUP BY movie_id
