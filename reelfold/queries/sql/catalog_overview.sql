-- Headline totals, from the single ratings.
-- uses: fact_ratings, dim_movies
WITH known AS (SELECT movie_id FROM fact_ratings SEMI JOIN dim_movies USING (movie_id))
SELECT count(movie_id) AS movie_count,
       (SELECT count(DISTINCT movie_id) FROM known) AS rated_movie_count,
       (SELECT count(*) FROM known) AS movielens_rating_count,
       count(imdb_average_rating) AS imdb_movie_count,
       ifnull(sum(imdb_vote_count), 0)::BIGINT AS imdb_vote_count
FROM dim_movies
