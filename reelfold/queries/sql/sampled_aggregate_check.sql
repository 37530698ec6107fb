-- A hundred movies' stored statistics beside those of their raw ratings.
-- uses: movie_metrics, fact_ratings
WITH chosen AS (
    SELECT movie_id, movielens_rating_count AS stored_count, movielens_average_rating AS stored_mean
    FROM movie_metrics WHERE movielens_rating_count IS NOT NULL
    ORDER BY sha256(movie_id::VARCHAR) LIMIT 100
)
SELECT *, stored_count = source_count AND abs(stored_mean - source_mean) <= 1e-9 AS passed
FROM chosen
JOIN (SELECT movie_id, count(*) AS raw_rows FROM ratings GROUP BY ALL) USING (movie_id)
JOIN (SELECT movie_id, count(*) AS source_count, avg(rating) AS source_mean
      FROM fact_ratings GROUP BY ALL) USING (movie_id)
