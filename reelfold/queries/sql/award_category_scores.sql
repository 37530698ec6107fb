-- Scores of winning and losing movies per category, each movie counted once.
-- uses: award_details
SELECT category, won, count(*) AS record_count, count(movie_id) AS matched_records,
       count(DISTINCT movie_id) AS movie_count,
       avg(movielens_average_rating) FILTER (copy_no = 1) AS movielens_mean,
       avg(imdb_average_rating) FILTER (copy_no = 1) AS imdb_mean
FROM (SELECT *, row_number() OVER (PARTITION BY category, won, movie_id) AS copy_no FROM award_details)
GROUP BY category, won
