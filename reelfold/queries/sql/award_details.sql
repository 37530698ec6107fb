-- Every nomination beside the movie that it names.
-- uses: import_awards, matchable_movies
SELECT import_awards.*, movie_id, movielens_average_rating, movielens_rating_count,
       imdb_average_rating, imdb_vote_count
FROM import_awards
LEFT JOIN (SELECT * FROM matchable_movies WHERE release_year >= 1979)
    ON title_key = regexp_replace(lower(film_title), '[^a-z0-9]', '', 'g')
    AND ceremony_year - 1 = release_year
