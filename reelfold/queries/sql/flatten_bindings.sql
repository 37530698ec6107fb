-- Title, item and country of every binding.
-- uses: response_lists
SELECT file_name, binding_no::INT AS binding_no,
       binding ->> '$.imdb.value' AS imdb_id,
       string_split(binding ->> '$.film.value', '/')[-1] AS wikidata_id,
       binding ->> '$.countryLabel.value' AS country
FROM (SELECT file_name, unnest(bindings) AS binding, generate_subscripts(bindings, 1) AS binding_no
      FROM response_lists)
