-- The movies that a title key and year identify, with their scores.
-- uses: match_candidates, dim_movies, movie_scores
SELECT title_key, movie_id, title AS movielens_title, release_year, movie_scores.* EXCLUDE (movie_id)
FROM match_candidates
JOIN (SELECT movie_id, title FROM dim_movies) USING (movie_id)
JOIN movie_scores USING (movie_id)
WHERE match_count = 1
