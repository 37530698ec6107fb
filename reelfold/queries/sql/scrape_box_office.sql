-- The films of the accepted pages.
-- uses: chart_films, audit_gross_pages
SELECT chart_films.* EXCLUDE (row_no), source_url, snapshot_at AS snapshot_at_utc
FROM chart_films JOIN audit_gross_pages USING (page_id) JOIN gross_pages USING (page_id)
WHERE status = 'ok'
