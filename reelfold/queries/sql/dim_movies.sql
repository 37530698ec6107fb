-- One row per catalog movie, with outside ids, year, runtime and score.
WITH film AS (
    SELECT DISTINCT ON (movie_id) * FROM movies
    ORDER BY movie_id, title NULLS FIRST, genres NULLS FIRST
), link AS (
    SELECT DISTINCT ON (movie_id) *,
           'tt' || lpad(imdb_id, greatest(length(imdb_id), 7)::INT, '0') AS tconst
    FROM links
    ORDER BY movie_id, imdb_id NULLS FIRST, tmdb_id NULLS FIRST
), outside AS (
    SELECT tconst,
           try_cast(regexp_extract(COLUMNS('^(start_year|runtime_minutes)$'),
               '^[\t-\r\x{85}\pZ]*([+-]?[0-9]+)[\t-\r\x{85}\pZ]*$', 1) AS INT) AS '\1'
    FROM title_basics
)
SELECT movie_id, title, genres, imdb_id, tmdb_id, tconst,
       coalesce(start_year, try_cast(regexp_extract(title, '\(([0-9]{4})\)[\t-\r ]*$', 1) AS INT))
           AS release_year,
       runtime_minutes, average_rating AS imdb_average_rating, num_votes AS imdb_vote_count
FROM film
LEFT JOIN link USING (movie_id)
LEFT JOIN outside USING (tconst)
LEFT JOIN title_ratings USING (tconst)
