-- The valid ratings, with their instant and UTC year.
SELECT *,
       to_timestamp(rating_timestamp) AS rated_at,
       year(make_timestamp(rating_timestamp * 1000000))::INT AS rating_year
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
  AND rating >= 0.5 AND rating <= 5 AND NOT isnan(rating) AND rating_timestamp > 0
