-- The cell texts of every row inside each chart.
-- uses: page_elements, page_charts
WITH cells_of_rows AS (
    SELECT page_id, parent_spot AS spot, list(text ORDER BY page_elements.spot) AS cells
    FROM page_elements WHERE tag IN ('th', 'td') GROUP BY page_id, parent_spot
)
SELECT tr.page_id, row_number() OVER (PARTITION BY tr.page_id ORDER BY tr.spot)::INT AS row_no,
       ifnull(cells, []) AS cells
FROM page_elements AS tr
LEFT JOIN cells_of_rows USING (page_id, spot)
JOIN page_charts AS chart ON chart.page_id = tr.page_id AND tr.spot BETWEEN chart.spot AND chart.end_spot
WHERE tr.tag = 'tr'
