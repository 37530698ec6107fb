-- Every piece of every movie's genre list, repeats included.
-- uses: dim_movies
SELECT * FROM (SELECT movie_id, release_year, unnest(string_split(genres, '|')) AS genre FROM dim_movies)
WHERE genre <> '(no genres listed)'
