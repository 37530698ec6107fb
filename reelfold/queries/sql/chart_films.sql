-- The chart rows that give a rank, title, gross and year.
-- uses: html_table_cells
SELECT * FROM (
    SELECT page_id, row_no,
           try_cast(regexp_extract(cells[1], '^([0-9]+)($|[^\pL\p{Nd}_])', 1) AS INT) AS rank,
           nullif(rtrim(cells[3], ' †‡*'), '') AS title,
           try_cast(replace(regexp_extract(cells[4], '\$[\t-\r\x{85}\pZ]*([0-9,]+)', 1), ',', '')
                    AS BIGINT) AS worldwide_gross_usd,
           try_cast(regexp_extract(cells[5], '(^|[^\pL\p{Nd}_])((19|20)[0-9]{2})($|[^\pL\p{Nd}_])', 2)
                    AS INT) AS release_year
    FROM html_table_cells
) WHERE COLUMNS(*) IS NOT NULL
