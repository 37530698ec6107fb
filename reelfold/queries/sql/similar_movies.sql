-- Each widely rated movie's ten best partners, by trying all pairs.
-- uses: fact_ratings
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM fact_ratings) QUALIFY audience >= 100
), pairs AS (
    SELECT one.movie_id, other.movie_id AS similar_movie_id, count(*) AS shared_users,
           count(*) / (one.audience + other.audience - count(*)) AS jaccard
    FROM seen AS one JOIN seen AS other ON one.user_id = other.user_id AND one.movie_id <> other.movie_id
    GROUP BY one.movie_id, other.movie_id, one.audience, other.audience
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, similar_movie_id)::INT AS place,
       similar_movie_id, shared_users, jaccard
FROM pairs
QUALIFY place <= 10
