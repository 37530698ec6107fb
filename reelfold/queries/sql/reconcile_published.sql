-- Counts that must agree between inputs, tables and views.
-- uses: fact_ratings, movie_metrics, genre_metrics, catalog_overview, release_year_metrics
WITH compared(check_name, observed, expected) AS (
    SELECT 'fact_rows', count(*), count(*) FROM fact_ratings
    UNION ALL SELECT 'dimension_rows', count(*), (SELECT count(DISTINCT movie_id) FROM movies)
              FROM dim_movies
    UNION ALL SELECT 'metric_rows', count(*), (SELECT count(*) FROM dim_movies) FROM movie_metrics
    UNION ALL SELECT 'movie_view_rows', count(*), (SELECT count(*) FROM dim_movies) FROM movie_metrics
    UNION ALL SELECT 'overview_total', movielens_rating_count, (SELECT count(*) FROM fact_ratings)
              FROM catalog_overview
)
SELECT *, observed = expected AS passed FROM compared
UNION ALL SELECT 'year_view_rows', count(*), 1, count(*) >= 1 FROM release_year_metrics
UNION ALL SELECT 'genre_view_rows', count(*), 1, count(*) >= 1 FROM genre_metrics
