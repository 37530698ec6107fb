-- Where each page's chart begins and ends.
-- uses: page_elements
SELECT DISTINCT ON (chart.page_id) chart.page_id, chart.spot, chart.end_spot
FROM page_elements AS chart
JOIN page_elements AS caption ON caption.page_id = chart.page_id AND caption.parent_spot = chart.spot
WHERE caption.tag = 'caption' AND contains(caption.text, 'Highest-grossing films')
  AND regexp_matches(chart.token, '(?i:class)=(["'']([^"'']*\s)?)?wikitable[\s"''>]')
ORDER BY chart.page_id, chart.spot
