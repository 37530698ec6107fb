-- The four count and score columns of each movie.
-- uses: movie_metrics
SELECT movie_id, movielens_rating_count, movielens_average_rating, imdb_vote_count,
       imdb_average_rating
FROM movie_metrics
