-- Ratings per genre and release year, from the single ratings.
-- uses: fact_ratings, listed_genres
SELECT genre, release_year, count(*) AS rating_count, avg(rating) AS average_rating
FROM fact_ratings JOIN listed_genres USING (movie_id)
GROUP BY ALL
