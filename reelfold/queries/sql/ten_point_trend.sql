-- Both sources on a ten-point scale, where they are well supported.
-- uses: release_year_metrics
SELECT release_year, movielens_rating_count, imdb_vote_count,
       if(movielens_rating_count >= 1000, 2 * movielens_average_rating, NULL) AS movielens_ten_point,
       if(imdb_vote_count >= 1000, imdb_weighted_average_rating, NULL) AS imdb_ten_point
FROM release_year_metrics
