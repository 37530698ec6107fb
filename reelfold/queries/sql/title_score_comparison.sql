-- Both scores per title, among well-supported movies.
-- uses: movie_metrics
SELECT title, count(*) AS movie_count,
       avg(movielens_average_rating) AS movielens_mean, avg(imdb_average_rating) AS imdb_mean,
       sum(movielens_rating_count)::BIGINT AS rating_total, sum(imdb_vote_count)::BIGINT AS vote_total
FROM movie_metrics
WHERE movielens_rating_count >= 1000 AND imdb_vote_count >= 1000
GROUP BY title
