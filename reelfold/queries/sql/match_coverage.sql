-- Matched and unmatched rows of each enrichment.
-- uses: box_office_matches, movie_entities, award_films
WITH covered(source, is_matched, saved) AS (
    SELECT 'box_office', movie_id IS NOT NULL, snapshot_at_utc FROM box_office_matches
    UNION ALL SELECT 'entities', wikidata_id IS NOT NULL, snapshot_at_utc FROM movie_entities
    UNION ALL SELECT 'awards', movie_id IS NOT NULL, snapshot_at_utc FROM award_films
)
SELECT source, count(is_matched) AS total_rows, count(*) FILTER (is_matched) AS matched_rows,
       total_rows - matched_rows AS unmatched_rows, max(saved) AS latest_snapshot,
       matched_rows > 0 AS passed
FROM unnest(['box_office', 'entities', 'awards']) AS sources(source) LEFT JOIN covered USING (source)
GROUP BY source
