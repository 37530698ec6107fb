-- Nominations and wins per film and ceremony, summed up from the single nominations.
-- uses: award_details, matchable_movies
WITH films AS (
    SELECT ceremony_year, film_title, count(won) AS nomination_count, sum(won::INT)::BIGINT AS win_count,
           min(COLUMNS('source_url|snapshot_at_utc')), any_value(movie_id) AS movie_id
    FROM award_details
    GROUP BY ceremony_year, film_title HAVING film_title IS NOT NULL
)
SELECT * EXCLUDE (title_key) FROM films LEFT JOIN matchable_movies USING (movie_id)
