-- Scores, countries, box office and awards of each movie.
-- uses: dim_movies, movie_scores, movie_countries, box_office_matches, award_details
WITH made AS (
    SELECT movie_id, list(country ORDER BY country) AS names FROM movie_countries GROUP BY ALL
), charted AS (
    SELECT movie_id, count(*) AS listings, min(rank) AS best_rank,
           max(worldwide_gross_usd) AS highest_gross_usd
    FROM box_office_matches GROUP BY ALL
), honoured AS (
    SELECT movie_id, count(*) AS nominations, count(*) FILTER (won) AS wins
    FROM award_details GROUP BY ALL
)
SELECT movie_id, title, release_year, movie_scores.* EXCLUDE (movie_id), ifnull(names, []) AS countries,
       ifnull(listings, 0) AS chart_rows, best_rank, highest_gross_usd,
       ifnull(nominations, 0) AS nomination_count, ifnull(wins, 0) AS win_count
FROM dim_movies JOIN movie_scores USING (movie_id)
LEFT JOIN made USING (movie_id) LEFT JOIN charted USING (movie_id) LEFT JOIN honoured USING (movie_id)
