-- The first check that each award file fails.
-- uses: award_file_records, award_file_rows
WITH counted AS (
    SELECT file_id, count(*) AS records, count(DISTINCT award_id) AS ids,
           count(*) FILTER (award_id IS NOT NULL AND ceremony_year BETWEEN 1929 AND 2024
                            AND category IS NOT NULL AND won IS NOT NULL) AS sound
    FROM award_file_rows GROUP BY file_id
)
SELECT file_id,
       CASE WHEN sha256(content) <> pinned_sha256 THEN 'bad_checksum'
            WHEN fields IS DISTINCT FROM ['id', 'year', 'category', 'film', 'nominee', 'won']
                THEN 'bad_header'
            WHEN sound < records THEN 'bad_value'
            WHEN ifnull(records, 0) < min_rows THEN 'too_few_rows'
            WHEN ids < records THEN 'duplicate_id'
            ELSE 'ok' END AS status,
       ifnull(records, 0) AS record_count
FROM award_files
LEFT JOIN (SELECT * FROM award_file_records WHERE record_no = 1) USING (file_id)
LEFT JOIN counted USING (file_id)
