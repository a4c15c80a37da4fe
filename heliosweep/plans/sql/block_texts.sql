-- The blocks of all result files. A Latin-1 byte above 127 is two bytes in UTF-8, starting with C2 or C3.
WITH escaped AS (
    SELECT file_id, regexp_replace(content::VARCHAR, '\\x([89AB].)', '\\xc2\\x\1', 'g') AS bytes
    FROM iv_files WHERE file_path LIKE '%.iv'
), decoded AS (
    SELECT file_id, decode(bytes
        .replace('\xC', '\xc3\x8').replace('\xD', '\xc3\x9')
        .replace('\xE', '\xc3\xa').replace('\xF', '\xc3\xb')::BLOB) AS text
    FROM escaped
), cut AS (
    SELECT file_id,
        string_split(regexp_replace(text, 'Batch simulation #\s*\d+\s*step\s+\d', '✂\0', 'g'), '✂')[2:] AS blocks
    FROM decoded
)
SELECT file_id, generate_subscripts(blocks, 1) AS block_no, unnest(blocks) AS block FROM cut
