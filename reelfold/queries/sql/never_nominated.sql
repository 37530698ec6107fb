-- Well-known movies without a matched nomination.
-- uses: dim_movies, award_films
SELECT movie_id, title, release_year, imdb_vote_count, imdb_average_rating
FROM dim_movies ANTI JOIN award_films USING (movie_id)
WHERE release_year BETWEEN 1979 AND 2023 AND imdb_vote_count >= 1000
