-- The twenty latest matched award films.
-- uses: award_films
SELECT row_number() OVER (ORDER BY ceremony_year DESC, win_count DESC, film_title)::INT AS place,
       ceremony_year, film_title, nomination_count, win_count, movie_id,
       movielens_rating_count, movielens_average_rating
FROM award_films WHERE movie_id IS NOT NULL
QUALIFY place <= 20
