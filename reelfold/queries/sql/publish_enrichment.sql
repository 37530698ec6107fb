-- Sizes, id coverage and matches of the three enrichments.
-- uses: dim_movies, scrape_box_office, import_entities, import_awards, match_coverage
SELECT (SELECT count(*) FROM scrape_box_office) AS web_scraped_rows,
       (SELECT count(*) FROM import_entities) AS entity_rows,
       (SELECT count(*) FROM import_awards) AS award_rows,
       requested_ids, matched_ids, requested_ids - matched_ids AS unmatched_ids,
       ((20000 * matched_ids + requested_ids) // nullif(2 * requested_ids, 0)) / 100 AS coverage_percent,
       (SELECT matched_rows FROM match_coverage WHERE source = 'box_office') AS web_matched_movies,
       (SELECT matched_rows FROM match_coverage WHERE source = 'entities') AS entity_matched_movies,
       (SELECT matched_rows FROM match_coverage WHERE source = 'awards') AS award_matched_movies,
       (SELECT bool_and(passed) FROM match_coverage) AS published
FROM (SELECT count(tconst) AS requested_ids,
             count(DISTINCT tconst) FILTER (tconst IN (SELECT imdb_id FROM import_entities)) AS matched_ids
      FROM dim_movies)
