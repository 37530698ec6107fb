-- The CSV records of each award file as lists of fields; record 1 is the header.
-- uses: repair_award_encoding
WITH split AS (
    SELECT file_id, list_filter(
               regexp_extract_all(repaired_text,
                   '("([^"]|"")*")?[^,\r\n]*(,("([^"]|"")*")?[^,\r\n]*)*'),
               lambda line: line <> '') AS lines
    FROM repair_award_encoding
)
SELECT file_id, record_no, list_transform(
           regexp_extract_all(line || ',', '(("([^"]|"")*")?[^,]*),', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no FROM split)
