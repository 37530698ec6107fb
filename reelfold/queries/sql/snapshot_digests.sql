-- Size, digest and time of every stored file.
WITH stored(source, name, bytes, saved) AS (
    SELECT 'gross_pages', page_id::VARCHAR, encode(html), snapshot_at FROM gross_pages
    UNION ALL SELECT 'entity_responses', file_name, encode(body), snapshot_at FROM entity_responses
    UNION ALL SELECT 'award_files', file_id::VARCHAR, content, snapshot_at FROM award_files
    UNION ALL SELECT 'landed_files', file_path, content, modified_at FROM landed_files
)
SELECT source, name, octet_length(bytes) AS size_bytes, sha256(bytes) AS sha256,
       strftime(make_timestamp(epoch_us(saved)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS saved_at,
       max(saved) OVER (PARTITION BY source) AS source_snapshot_at
FROM stored
