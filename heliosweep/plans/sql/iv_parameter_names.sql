-- uses: iv_parameter_values
SELECT raw_name, clean_name, count(DISTINCT file_id) AS n_files, count(*) AS n_lines
FROM iv_parameter_values GROUP BY ALL
