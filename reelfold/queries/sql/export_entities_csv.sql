-- Titles, items and countries, numbered in key order.
-- uses: import_entities
SELECT row_number() OVER (ORDER BY imdb_id, wikidata_id) AS record_no,
       imdb_id, wikidata_id, country_of_origin
FROM import_entities
