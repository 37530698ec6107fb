-- Every movie with its items and their country lists.
-- uses: dim_movies, movie_scores, import_entities
WITH found AS (
    SELECT movie_id, list(DISTINCT wikidata_id) AS items,
           list(DISTINCT country_of_origin) FILTER (country_of_origin IS NOT NULL) AS origins,
           max(snapshot_at_utc) AS snapshot_at_utc
    FROM dim_movies JOIN import_entities ON tconst = import_entities.imdb_id
    GROUP BY movie_id
)
SELECT movie_id, title, release_year, movie_scores.* EXCLUDE (movie_id),
       array_to_string(list_sort(items), '; ') AS wikidata_id,
       array_to_string(list_sort(origins), '; ') AS country_of_origin, snapshot_at_utc
FROM dim_movies JOIN movie_scores USING (movie_id) LEFT JOIN found USING (movie_id)
