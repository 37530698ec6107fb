-- The films of the accepted pages, numbered as they stand there.
-- uses: chart_films, audit_gross_pages
SELECT row_number() OVER (ORDER BY page_id, row_no) AS record_no, chart_films.* EXCLUDE (row_no)
FROM chart_films JOIN audit_gross_pages USING (page_id)
WHERE status = 'ok'
