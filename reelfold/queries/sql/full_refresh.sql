-- The size of every published table and view.
-- uses: fact_ratings, movie_metrics, genre_metrics, release_year_metrics
-- uses: movie_countries, match_coverage
SELECT 'fact_ratings' AS relation, 'table' AS kind, count(*) AS row_count FROM fact_ratings
UNION ALL SELECT 'dim_movies', 'table', count(*) FROM dim_movies
UNION ALL SELECT 'movie_metrics', 'table', count(*) FROM movie_metrics
UNION ALL SELECT 'genre_metrics', 'table', count(*) FROM genre_metrics
UNION ALL SELECT 'catalog_overview', 'view', 1
UNION ALL SELECT 'release_year_metrics', 'view', count(*) FROM release_year_metrics
UNION ALL SELECT 'movies_view', 'view', count(*) FROM movie_metrics
UNION ALL SELECT 'genres_view', 'view', count(*) FROM genre_metrics
UNION ALL SELECT * FROM (
    SELECT 'gross_films', 'table', count(*) FROM scrape_box_office
    UNION ALL SELECT 'entity_films', 'table', count(*) FROM import_entities
    UNION ALL SELECT 'award_records', 'table', count(*) FROM import_awards
    UNION ALL SELECT 'box_office_matches', 'view', count(*) FROM box_office_matches
    UNION ALL SELECT 'movie_entities', 'view', count(*) FROM movie_entities
    UNION ALL SELECT 'movie_countries', 'view', count(*) FROM movie_countries
    UNION ALL SELECT 'award_films', 'view', count(*) FROM award_films
    UNION ALL SELECT 'award_details', 'view', count(*) FROM award_details
) WHERE (SELECT bool_and(passed) FROM match_coverage)
