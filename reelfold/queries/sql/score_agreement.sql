-- Mean scores and their correlation per genre.
-- uses: movie_scores, listed_genres
WITH scored AS (
    SELECT DISTINCT genre, movie_id, 2 * movielens_average_rating AS stars, imdb_average_rating AS score
    FROM movie_scores JOIN listed_genres USING (movie_id)
    WHERE movielens_rating_count >= 30 AND imdb_vote_count >= 1000 AND score IS NOT NULL
)
SELECT genre, count(*) AS movie_count, avg(stars) AS movielens_ten_point, avg(score) AS imdb_ten_point,
       if(count(DISTINCT stars) > 1 AND count(DISTINCT score) > 1, corr(stars, score), NULL)
           AS correlation
FROM scored
GROUP BY genre
