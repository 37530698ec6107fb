-- The required files of each delivery that are absent or empty.
SELECT delivery_id,
       unnest(['catalog.zip', 'catalog.zip.md5', 'title.ratings.tsv.gz', 'title.basics.tsv.gz'])
           AS file_name
FROM deliveries
EXCEPT
SELECT delivery_id, file_name FROM landed_files WHERE octet_length(content) > 0
