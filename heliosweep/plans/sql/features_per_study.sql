-- uses: feature_catalog
WITH filled AS (
    SELECT run_id, study_id, param_no, value,
        CASE WHEN is_logged THEN log10(value) ELSE coalesce(value, middle) END AS x
    FROM clean_values
    LEFT JOIN feature_catalog USING (study_id, param_name)
    JOIN (SELECT study_id, param_no, median(value) AS middle FROM clean_values GROUP BY ALL) USING (study_id, param_no)
)
SELECT run_id, study_id,
    max(x) FILTER (param_no = 1) AS x1, max(x) FILTER (param_no = 2) AS x2,
    max(x) FILTER (param_no = 3) AS x3, max(x) FILTER (param_no = 4) AS x4,
    max(x) FILTER (param_no = 5) AS x5, max(x) FILTER (param_no = 6) AS x6,
    max(x) FILTER (param_no = 7) AS x7,
    count(x) - count(value) AS n_imputed
FROM filled GROUP BY run_id, study_id
