-- Total gross and mean scores per charted title.
-- uses: box_office_matches
SELECT web_title, count(*) AS chart_rows, count(movie_id) AS matched_rows,
       sum(worldwide_gross_usd)::BIGINT AS total_gross_usd,
       avg(movielens_average_rating) AS movielens_mean, avg(imdb_average_rating) AS imdb_mean,
       make_timestamp(epoch_us(max(snapshot_at_utc))) AS latest_snapshot
FROM box_office_matches
GROUP BY web_title
