-- Every unmatched film beside every movie within two edits and one year, by trying all pairs.
-- uses: unmatched_title_reasons, match_candidates
SELECT source, title, sought_year, movie_id, release_year,
       levenshtein(film.title_key, movie.title_key)::INT AS edit_distance
FROM unmatched_title_reasons AS film
JOIN match_candidates AS movie ON release_year BETWEEN sought_year - 1 AND sought_year + 1
WHERE reason IN ('other_year', 'no_such_title')
  AND length(film.title_key) >= 6 AND length(movie.title_key) >= 6 AND edit_distance <= 2
