-- uses: csv_records
WITH names AS (
    SELECT export_id, place, n_fields, if(name = '', 'unnamed: ' || (place - 1), lower(name)) AS column_name
    FROM (SELECT export_id, len(fields) AS n_fields, generate_subscripts(fields, 1) AS place, unnest(fields) AS name
          FROM csv_records WHERE row_no = 0)
    QUALIFY place = min(place) OVER (PARTITION BY export_id, column_name)
), cells AS (
    SELECT names.export_id, column_name,
        CASE WHEN lower(fields[place]) NOT IN ('', 'nan', 'inf', '-inf') THEN fields[place] END AS value
    FROM names LEFT JOIN csv_records lines
        ON names.export_id = lines.export_id AND row_no > 0 AND len(fields) = n_fields
), by_file AS (
    SELECT export_id, column_name, count(value) AS n_values,
        bool_and(lower(value) IN ('true', 'false')) AS is_boolean,
        bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL)
            FILTER (value IS NOT NULL) AS is_bigint,
        bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(value AS DOUBLE)) IS TRUE) FILTER (value IS NOT NULL) AS is_double,
        min(try_cast(value AS DOUBLE)) AS least_number, max(try_cast(value AS DOUBLE)) AS greatest_number,
        min(value) AS least_text, max(value) AS greatest_text
    FROM cells GROUP BY export_id, column_name
), by_column AS (
    SELECT column_name,
        CASE WHEN sum(n_values) = 0 THEN 'double' WHEN bool_and(is_boolean) THEN 'boolean'
             WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double' ELSE 'string'
        END AS table_type
    FROM by_file GROUP BY column_name
)
SELECT export_id, column_name,
    CASE WHEN n_values = 0 THEN NULL WHEN is_boolean THEN 'boolean' WHEN is_bigint THEN 'bigint'
         WHEN is_double THEN 'double' ELSE 'string' END AS file_type,
    table_type, n_values,
    if(table_type IN ('bigint', 'double'), least_number, NULL) AS min_number,
    if(table_type IN ('bigint', 'double'), greatest_number, NULL) AS max_number,
    if(table_type = 'string', least_text, NULL) AS min_text,
    if(table_type = 'string', greatest_text, NULL) AS max_text
FROM by_file JOIN by_column USING (column_name)
