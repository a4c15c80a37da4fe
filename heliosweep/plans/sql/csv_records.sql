WITH lines AS (
    SELECT export_id, study_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
    FROM (SELECT *, [l FOR l IN regexp_split_to_array(content, '\r?\n|\r$') IF l <> ''] AS lines FROM csv_exports)
)
SELECT *,
    [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
     FOR f IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
FROM lines WHERE len(regexp_extract_all(line, '"')) % 2 = 0
