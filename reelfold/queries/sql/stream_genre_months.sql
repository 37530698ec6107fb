-- Ratings per genre and calendar month.
-- uses: fact_ratings, listed_genres
SELECT genre, date_trunc('month', make_timestamp(rating_timestamp * 1000000))::DATE AS rating_month,
       count(*) AS rating_count, avg(rating) AS average_rating
FROM fact_ratings JOIN listed_genres USING (movie_id)
GROUP BY ALL
