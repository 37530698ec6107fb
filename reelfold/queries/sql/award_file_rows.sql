-- The typed records of every award file, accepted or not.
-- uses: award_file_records
SELECT file_id,
       try_cast(regexp_extract(stripped[1], '^[+-]?[0-9]+$') AS BIGINT) AS award_id,
       try_cast(regexp_extract(stripped[2], '^[+-]?[0-9]+$') AS INT) AS ceremony_year,
       stripped[3] AS category, stripped[4] AS film_title, stripped[5] AS nominee,
       CASE fields[6] WHEN '1' THEN true WHEN '0' THEN false END AS won
FROM (SELECT *, list_transform(fields, lambda field: nullif(
                    regexp_replace(field, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')) AS stripped
      FROM award_file_records WHERE record_no > 1)
