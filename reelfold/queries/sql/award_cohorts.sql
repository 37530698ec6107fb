-- The mean outside score of winners, losing nominees and movies never nominated.
-- uses: award_films, never_nominated
SELECT 'winner' AS cohort, count(*) AS row_count, avg(imdb_average_rating) AS imdb_mean
FROM award_films WHERE win_count > 0 AND imdb_vote_count >= 1000
UNION ALL
SELECT 'nominee', count(*), avg(imdb_average_rating)
FROM award_films WHERE win_count = 0 AND imdb_vote_count >= 1000
UNION ALL
SELECT 'never_nominated', count(*), avg(imdb_average_rating) FROM never_nominated
