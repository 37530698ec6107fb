-- The ten most recent release years.
-- uses: release_year_metrics
SELECT row_number() OVER (ORDER BY release_year DESC)::INT AS place, * FROM release_year_metrics
QUALIFY place <= 10
