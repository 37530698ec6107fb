-- Film titles ranked by their wins.
-- uses: award_films
SELECT *, row_number() OVER (ORDER BY win_count DESC, film_title) AS place
FROM (SELECT film_title, sum(win_count)::BIGINT AS win_count,
             sum(nomination_count)::BIGINT AS nomination_count, avg(imdb_average_rating) AS imdb_mean,
             make_timestamp(epoch_us(max(snapshot_at_utc))) AS latest_snapshot
      FROM award_films GROUP BY film_title)
