-- The ten highest-ranked films of each chart.
-- uses: box_office_matches
SELECT * FROM box_office_matches QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY rank) <= 10
