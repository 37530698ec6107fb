-- Both score sources per release year, from the single ratings.
-- uses: fact_ratings, dim_movies
WITH stars AS (
    SELECT release_year,
           count(DISTINCT fact_ratings.movie_id) AS rated_movie_count,
           count(rating) AS movielens_rating_count,
           avg(rating) AS movielens_average_rating
    FROM dim_movies LEFT JOIN fact_ratings USING (movie_id)
    GROUP BY ALL
), votes AS (
    SELECT release_year, count(score) AS imdb_movie_count,
           ifnull(sum(weight), 0)::BIGINT AS imdb_vote_count,
           if(sum(weight) <> 0, sum(score * weight) / sum(weight), NULL)
               AS imdb_weighted_average_rating
    FROM (SELECT release_year, imdb_average_rating AS score, imdb_vote_count AS weight FROM dim_movies)
    GROUP BY ALL
)
SELECT * FROM stars JOIN votes USING (release_year)
