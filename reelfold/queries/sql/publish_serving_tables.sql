-- The served view of the movies.
-- uses: dim_movies, movie_scores
SELECT *
FROM (SELECT movie_id, title, genres, release_year, runtime_minutes, tconst FROM dim_movies)
JOIN movie_scores USING (movie_id)
