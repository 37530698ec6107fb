-- The movies of the fifteen most productive countries, ties kept.
-- uses: movie_countries, country_summary
SELECT movie_id, country, movie_rank, movie_countries.* EXCLUDE (movie_id, country)
FROM movie_countries JOIN country_summary USING (country)
WHERE movie_rank <= 15
