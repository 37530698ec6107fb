-- Whether all lookup batches of 200, and of 25, title ids have an accepted response.
-- uses: dim_movies, audit_entity_responses, flatten_bindings
WITH sizes AS (SELECT unnest([200, 25]) AS batch_size), batches AS (
    SELECT batch_size, count(*) AS id_count,
           printf('wikidata_%03d_%s.json', place // batch_size,
                  sha256(string_agg(tconst, chr(10) ORDER BY tconst))[:12]) AS file_name,
           bool_and(regexp_full_match(tconst, 'tt[0-9]{7,9}')) AS well_formed
    FROM sizes, (SELECT tconst, row_number() OVER (ORDER BY tconst) - 1 AS place
                 FROM dim_movies WHERE tconst IS NOT NULL)
    GROUP BY batch_size, place // batch_size
), judged AS (
    SELECT batch_size, id_count, file_name,
           CASE WHEN status = 'ok' THEN 'accepted' WHEN status IS NOT NULL THEN 'refused'
                WHEN well_formed THEN 'pending' ELSE 'invalid' END AS state
    FROM batches LEFT JOIN audit_entity_responses USING (file_name)
), matched AS (
    SELECT batch_size, count(DISTINCT imdb_id) AS ids
    FROM judged JOIN flatten_bindings USING (file_name) WHERE state = 'accepted' GROUP BY batch_size
)
SELECT batch_size, count(state) AS planned_batches,
       count(*) FILTER (state = 'accepted') AS accepted_batches,
       count(*) FILTER (state = 'refused') AS refused_batches,
       count(*) FILTER (state = 'invalid') AS invalid_batches,
       count(*) FILTER (state = 'pending') AS pending_batches,
       coalesce(sum(id_count) FILTER (state != 'accepted'), 0)::BIGINT AS outstanding_ids,
       coalesce(max(ids), 0) AS matched_ids,
       accepted_batches = planned_batches AND matched_ids > 0 AS passed
FROM sizes LEFT JOIN judged USING (batch_size) LEFT JOIN matched USING (batch_size)
GROUP BY batch_size
