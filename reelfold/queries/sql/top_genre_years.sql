-- The ten most rated pairs of genre and release year.
-- uses: genre_metrics
SELECT row_number() OVER (ORDER BY rating_count DESC, genre, release_year NULLS FIRST)::INT AS place,
       * RENAME (average_rating AS movielens_average_rating)
FROM genre_metrics
QUALIFY place <= 10
