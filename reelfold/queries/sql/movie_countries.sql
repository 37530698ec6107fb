-- One row per movie and producing country.
-- uses: movie_entities, movie_scores
WITH listed AS (
    SELECT movie_id, list_distinct(list_transform(
               string_split(country_of_origin, ';'), lambda piece: nullif(trim(piece, ' '), ''))) AS names
    FROM movie_entities
)
SELECT movie_id, unnest(names) AS country, len(names) AS movie_country_count,
       movie_scores.* EXCLUDE (movie_id)
FROM listed JOIN movie_scores USING (movie_id)
