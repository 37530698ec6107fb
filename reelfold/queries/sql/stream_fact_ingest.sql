-- Valid ratings per year, and the rejected ones under a null year.
-- uses: fact_ratings
SELECT rating_year, count(*) AS row_count, avg(rating) AS average_rating FROM fact_ratings GROUP BY ALL
UNION ALL
SELECT NULL, count(*) - (SELECT count(*) FROM fact_ratings), NULL FROM ratings
