-- Rows, nulls and characters of text in each core table.
-- uses: fact_ratings, dim_movies, movie_metrics, genre_metrics
SELECT 'fact_ratings' AS table_name, count(*) AS row_count, 0::BIGINT AS null_values,
       0::BIGINT AS text_characters
FROM fact_ratings
UNION ALL
SELECT 'dim_movies', count(*), ifnull(sum(10 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT,
       ifnull(sum(length(concat(title, genres, imdb_id, tmdb_id, tconst))), 0)::BIGINT
FROM dim_movies
UNION ALL
SELECT 'movie_metrics', count(*), ifnull(sum(13 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT,
       ifnull(sum(length(concat(title, genres, imdb_id, tmdb_id, tconst))), 0)::BIGINT
FROM movie_metrics
UNION ALL
SELECT 'genre_metrics', count(*), count(*) - count(release_year), ifnull(sum(length(genre)), 0)::BIGINT
FROM genre_metrics
