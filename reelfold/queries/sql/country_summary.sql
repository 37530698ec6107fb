-- Movies and ratings per producing country.
-- uses: movie_countries
SELECT country, count(DISTINCT movie_id) AS movie_count,
       count(*) FILTER (movie_country_count > 1) AS coproduction_count,
       ifnull(sum(movielens_rating_count), 0)::BIGINT AS rating_count,
       weighted_avg(movielens_average_rating, movielens_rating_count) AS movielens_average_rating,
       rank() OVER (ORDER BY count(DISTINCT movie_id) DESC)::INT AS movie_rank
FROM movie_countries
GROUP BY country
