-- Every charted film beside the movie that it names.
-- uses: scrape_box_office, matchable_movies
WITH charted AS (
    SELECT page_id, rank, title AS web_title, release_year, worldwide_gross_usd, source_url,
           snapshot_at_utc, regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS title_key
    FROM scrape_box_office
)
SELECT * EXCLUDE (title_key) FROM charted LEFT JOIN matchable_movies USING (title_key, release_year)
