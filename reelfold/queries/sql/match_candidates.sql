-- Each movie's title key, and how many movies of its year share it.
-- uses: dim_movies
SELECT unnest(list(movie_id)) AS movie_id,
       regexp_replace(lower(if(title SIMILAR TO '(?s).* \([0-9]{4}\)', left(title, -7), title)),
                      '[^a-z0-9]', '', 'g') AS title_key,
       release_year, count(*) AS match_count
FROM dim_movies
GROUP BY title_key, release_year
