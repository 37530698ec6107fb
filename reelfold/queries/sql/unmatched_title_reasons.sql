-- Why each charted or nominated film found no movie.
-- uses: box_office_matches, award_films, match_candidates
WITH sought AS (
    SELECT source, title, sought_year, regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS title_key,
           count(*) AS row_count
    FROM (SELECT 'box_office', web_title, release_year FROM box_office_matches WHERE movie_id IS NULL
          UNION ALL
          SELECT 'awards', film_title, ceremony_year - 1 FROM award_films WHERE movie_id IS NULL
         ) AS missed(source, title, sought_year)
    GROUP BY ALL
)
SELECT source, title, sought_year, title_key,
       CASE WHEN source = 'awards' AND sought_year < 1979 THEN 'before_1980'
            WHEN count(*) FILTER (release_year = sought_year) > 1 THEN 'ambiguous'
            WHEN title_key = '' THEN 'empty_key'
            WHEN count(movie_id) > 0 THEN 'other_year'
            ELSE 'no_such_title' END AS reason,
       row_count
FROM sought LEFT JOIN match_candidates USING (title_key)
GROUP BY source, title, sought_year, title_key, row_count
