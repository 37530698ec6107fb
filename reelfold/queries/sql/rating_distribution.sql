-- Each movie's half-star histogram and median.
-- uses: fact_ratings
SELECT movie_id, len(given) AS rating_count,
       [len([stars FOR stars IN given IF floor(stars * 2) = bin]) FOR bin IN range(1, 11)]
           AS half_star_counts,
       list_median(given) AS median_rating
FROM (SELECT movie_id, list(rating) AS given FROM fact_ratings GROUP BY movie_id)
