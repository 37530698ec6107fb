-- Whether each page has a chart ranked 1 to n.
-- uses: page_charts, html_table_cells, chart_films
SELECT page_id,
       CASE WHEN page_id NOT IN (SELECT page_id FROM page_charts) THEN 'no_table'
            WHEN count(rank) = 0 THEN 'no_rows'
            WHEN min(rank) <> 1 OR max(rank) <> count(rank) OR count(DISTINCT rank) <> count(rank)
                THEN 'bad_ranks'
            ELSE 'ok' END AS status,
       count(row_no) AS table_rows, count(rank) AS parsed_rows, count(DISTINCT rank) AS distinct_ranks
FROM gross_pages
LEFT JOIN html_table_cells USING (page_id)
LEFT JOIN chart_films USING (page_id, row_no)
GROUP BY page_id
