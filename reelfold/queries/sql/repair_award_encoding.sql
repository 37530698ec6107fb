-- Each file's text. Its hex digits are cut into ASCII runs, UTF-8 sequences and stray bytes.
WITH cut AS (
    SELECT file_id, hex(content) LIKE 'EFBBBF%' AS had_bom,
           regexp_extract_all(
               regexp_replace(hex(content), '^EFBBBF', ''),
               '([0-7].)+|(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)[89AB].'
               || '|(F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].|..') AS pieces
    FROM award_files
)
SELECT file_id,
       ifnull(array_to_string(list_transform(pieces, lambda piece: CASE
           WHEN length(piece) > 2 OR piece < '80' THEN decode(unhex(piece))
           WHEN piece < 'A0' THEN '€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ'[('0x' || piece)::INT - 127]
           ELSE chr(('0x' || piece)::INT) END), ''), '') AS repaired_text,
       had_bom,
       len(list_filter(pieces, lambda piece: length(piece) = 2 AND piece >= '80')) AS repaired_bytes
FROM cut
