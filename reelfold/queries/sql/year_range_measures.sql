-- Totals and means of each core view for the release years 1990 to 2009.
-- uses: catalog_overview, release_year_metrics, genre_metrics, movie_metrics
SELECT 'years' AS scope, count(*) AS row_count,
       sum(movielens_rating_count)::BIGINT AS rating_total, sum(imdb_vote_count)::BIGINT AS vote_total,
       weighted_avg(movielens_average_rating, movielens_rating_count) AS movielens_mean,
       sum(imdb_weighted_average_rating * imdb_vote_count) / nullif(vote_total, 0) AS imdb_mean
FROM release_year_metrics WHERE release_year BETWEEN 1990 AND 2009
UNION ALL
SELECT 'genres', count(*), sum(rating_count)::BIGINT, NULL,
       weighted_avg(average_rating, rating_count), NULL
FROM genre_metrics WHERE release_year BETWEEN 1990 AND 2009
UNION ALL
SELECT 'movies', count(*), sum(movielens_rating_count)::BIGINT, sum(imdb_vote_count)::BIGINT,
       avg(movielens_average_rating), avg(imdb_average_rating)
FROM movie_metrics
WHERE release_year BETWEEN 1990 AND 2009 AND movielens_rating_count >= 1000 AND imdb_vote_count >= 1000
UNION ALL
SELECT 'overview', 1, movielens_rating_count, imdb_vote_count, NULL, NULL FROM catalog_overview
