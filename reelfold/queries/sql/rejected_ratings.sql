-- How many ratings fail each rule first.
WITH checked AS (
    SELECT CASE WHEN user_id IS NULL THEN 'missing_user'
                WHEN movie_id IS NULL THEN 'missing_movie'
                WHEN rating IS NULL THEN 'missing_rating'
                WHEN isnan(rating) OR rating < 0.5 OR rating > 5 THEN 'rating_out_of_range'
                WHEN rating_timestamp IS NULL THEN 'missing_timestamp'
                WHEN rating_timestamp <= 0 THEN 'bad_timestamp'
                ELSE 'valid' END AS verdict
    FROM ratings
)
SELECT reason, count(verdict) AS row_count,
       count(verdict) / nullif((SELECT count(*) FROM ratings), 0) AS share
FROM unnest(['missing_user', 'missing_movie', 'missing_rating', 'rating_out_of_range',
             'missing_timestamp', 'bad_timestamp', 'valid']) AS reasons(reason)
LEFT JOIN checked ON verdict = reason
GROUP BY reason
