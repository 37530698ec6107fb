-- Rating measures by genre and decade; each movie counts once in a subtotal.
-- uses: movie_metrics, listed_genres
WITH dated AS (
    SELECT movie_id, (floor(release_year / 10) * 10)::INT AS decade FROM movie_metrics
), members(grain, genre, decade, movie_id) AS (
    SELECT 'genre_decade', genre, decade, movie_id FROM listed_genres JOIN dated USING (movie_id)
    UNION SELECT 'genre', genre, NULL, movie_id FROM listed_genres
    UNION SELECT 'decade', NULL, decade, movie_id FROM dated
    UNION SELECT 'all', NULL, NULL, movie_id FROM dated
)
SELECT grain, genre, decade, count(*) AS movie_count,
       ifnull(sum(movielens_rating_count), 0)::BIGINT AS rating_count,
       weighted_avg(movielens_average_rating, movielens_rating_count) AS weighted_mean,
       avg(movielens_average_rating) AS unweighted_mean
FROM members JOIN movie_metrics USING (movie_id)
GROUP BY grain, genre, decade
