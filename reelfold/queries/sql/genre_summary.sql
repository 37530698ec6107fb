-- Genres ranked by their number of ratings and by their mean.
-- uses: fact_ratings, listed_genres
SELECT genre, count(*) AS rating_count, avg(rating) AS movielens_average_rating,
       row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS count_position,
       row_number() OVER (ORDER BY round(avg(rating), 9) DESC, genre)::INT AS mean_position
FROM fact_ratings JOIN listed_genres USING (movie_id)
GROUP BY genre
