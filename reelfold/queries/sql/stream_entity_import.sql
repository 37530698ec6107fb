-- Each title and item with its countries, and how often and when it was last seen.
-- uses: flatten_bindings, audit_entity_responses
SELECT imdb_id, wikidata_id,
       array_to_string(list_sort(list(DISTINCT country) FILTER (country <> '')), '; ')
           AS country_of_origin,
       count(DISTINCT file_name) AS response_count, max(snapshot_at) AS last_seen_at
FROM flatten_bindings JOIN audit_entity_responses USING (file_name) JOIN entity_responses USING (file_name)
WHERE status = 'ok'
GROUP BY imdb_id, wikidata_id
