-- uses: iv_blocks
WITH sections AS (
    SELECT file_id, block_no,
        [line FOR line IN string_split(
            regexp_extract(block, '(?s)\*\*Batch parameters\*\*(.*?)(\n\s*\n|\n    v\(V\))', 1), chr(10))
         IF contains(line, ':')] AS lines
    FROM block_texts JOIN iv_blocks USING (file_id, block_no) WHERE status = 'accepted'
), parts AS (
    SELECT *,
        regexp_extract(line, '^\s*([^:]*?)\s*:', 1) AS raw_name,
        regexp_extract(line, ':\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1).nullif('')::DOUBLE AS value,
        trim(string_split(regexp_extract(raw_name, '^(.*?)\(L\d+\)', 1), '-')[-1]) AS layer,
        trim(if(contains(raw_name, '>>'), regexp_extract(raw_name, '>>([^\[]*)', 1), raw_name)) AS quantity,
        translate(replace(regexp_extract(raw_name, '\[([^\]]*)\]', 1), '/', 'per'), 'µ³²', 'u32') AS unit
    FROM (SELECT file_id, block_no, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM sections)
)
SELECT file_id, block_no, line_no, raw_name,
    concat_ws('_', layer, replace(quantity, '/', '_per_'), regexp_replace(unit, '[^\pL\pN_]', '', 'g'))
        .replace(' ', '_').regexp_replace('_+', '_', 'g').trim('_') AS clean_name,
    CASE WHEN isfinite(value) THEN value END AS param_value
FROM parts
