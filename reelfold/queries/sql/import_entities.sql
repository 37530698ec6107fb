-- Each title and item with its countries, and the provenance of all accepted responses.
-- uses: stream_entity_import, audit_entity_responses
WITH accepted AS (
    SELECT * FROM entity_responses JOIN audit_entity_responses USING (file_name) WHERE status = 'ok'
)
SELECT imdb_id, wikidata_id, country_of_origin,
       (SELECT min(source_url) FROM accepted) AS source_url,
       (SELECT max(snapshot_at) FROM accepted) AS snapshot_at_utc
FROM stream_entity_import
