-- The nominations of the accepted files.
-- uses: award_file_rows, audit_award_files
SELECT award_file_rows.*, source_url, snapshot_at AS snapshot_at_utc
FROM award_file_rows JOIN audit_award_files USING (file_id) JOIN award_files USING (file_id)
WHERE status = 'ok'
