-- uses: dim_movies, audit_entity_responses, import_entities
WITH asked AS (
    SELECT unnest(requested_ids) AS tconst, status
    FROM entity_responses JOIN audit_entity_responses USING (file_name)
)
SELECT tconst,
    CASE
        WHEN NOT regexp_full_match(tconst, 'tt[0-9]{7,9}') THEN 'malformed_id'
        WHEN tconst IN (SELECT tconst FROM asked WHERE status = 'ok') THEN 'not_found'
        WHEN tconst IN (SELECT tconst FROM asked) THEN 'refused_response'
        ELSE 'never_requested'
    END AS reason,
    count(*) AS movie_count
FROM dim_movies
WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT imdb_id FROM import_entities)
GROUP BY tconst
