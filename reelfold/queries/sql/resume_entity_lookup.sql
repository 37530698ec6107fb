-- The catalog's title ids in batches of 200, and which of them have been answered.
-- uses: dim_movies
WITH batches AS (
    SELECT batch_index, count(*)::INT AS id_count, min(tconst) AS first_id, max(tconst) AS last_id,
           printf('wikidata_%03d_%s.json', batch_index,
                  sha256(string_agg(tconst, chr(10) ORDER BY tconst))[:12]) AS file_name,
           bool_and(regexp_full_match(tconst, 'tt[0-9]{7,9}')) AS well_formed
    FROM (SELECT tconst, (row_number() OVER (ORDER BY tconst) - 1) // 200 AS batch_index
          FROM dim_movies WHERE tconst IS NOT NULL)
    GROUP BY batch_index
)
SELECT * EXCLUDE (well_formed),
       CASE WHEN file_name IN (SELECT file_name FROM entity_responses) THEN 'stored'
            WHEN well_formed THEN 'pending' ELSE 'invalid' END AS status
FROM batches
