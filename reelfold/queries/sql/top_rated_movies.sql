-- The ten best-rated, well-supported movies.
-- uses: dim_movies, movie_scores
SELECT row_number() OVER (ORDER BY round(movielens_average_rating, 9) DESC, movie_id)::INT AS place,
       movie_id, title, release_year, movie_scores.* EXCLUDE (movie_id)
FROM (SELECT movie_id, title, release_year FROM dim_movies) JOIN movie_scores USING (movie_id)
WHERE movielens_rating_count >= 1000 AND imdb_vote_count >= 1000
QUALIFY place <= 10
