-- A least-squares line from mean stars to the outside score.
-- uses: movie_scores
WITH rated AS (
    SELECT movie_id, movielens_average_rating, imdb_average_rating,
           ifnull(imdb_average_rating IS NOT NULL AND imdb_vote_count >= 1000, false) AS is_training
    FROM movie_scores WHERE movielens_rating_count >= 30
), line AS (
    SELECT regr_slope(imdb_average_rating, movielens_average_rating) AS slope,
           regr_intercept(imdb_average_rating, movielens_average_rating) AS intercept
    FROM rated WHERE is_training HAVING count(DISTINCT movielens_average_rating) > 1
)
SELECT *, if(slope IS NULL, NULL, least(10, greatest(1, intercept + slope * movielens_average_rating)))
              AS predicted_imdb_rating
FROM rated LEFT JOIN line ON true
