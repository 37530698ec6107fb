-- Headline figures of the knowledge-base lookup.
-- uses: movie_entities, movie_countries
SELECT count(*) AS movie_count, count(nullif(wikidata_id, '')) AS found_movie_count,
       found_movie_count / nullif(movie_count, 0) AS coverage,
       make_timestamp(epoch_us(max(snapshot_at_utc))) AS latest_snapshot,
       (SELECT count(DISTINCT movie_id) FROM movie_countries) AS movies_with_country,
       (SELECT count(DISTINCT movie_id) FROM movie_countries WHERE movie_country_count > 1)
           AS coproduction_count,
       (SELECT count(DISTINCT country) FROM movie_countries) AS country_count
FROM movie_entities
