-- The first check that each response fails.
-- uses: response_lists, flatten_bindings
WITH checked AS (
    SELECT file_name, count(*) AS found,
           bool_and(ifnull(list_contains(requested_ids, imdb_id), false)) AS all_asked_for,
           bool_and(ifnull(regexp_full_match(wikidata_id, 'Q[0-9]+'), false)) AS all_items
    FROM flatten_bindings JOIN entity_responses USING (file_name) GROUP BY file_name
)
SELECT file_name,
       CASE WHEN len(requested_ids) = 0 OR len(requested_ids) > len(list_filter(
                     requested_ids, lambda id: regexp_full_match(id, 'tt[0-9]{7,9}'))) THEN 'bad_request'
            WHEN bindings IS NULL THEN 'unreadable'
            WHEN NOT all_asked_for THEN 'foreign_id'
            WHEN NOT all_items THEN 'bad_item'
            ELSE 'ok' END AS status,
       ifnull(found, 0) AS binding_count
FROM entity_responses JOIN response_lists USING (file_name) LEFT JOIN checked USING (file_name)
