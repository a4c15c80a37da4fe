-- uses: search_coordinates
WITH axes AS (
    SELECT DISTINCT study_id, param_name, is_logged, data_lo, data_hi FROM axis_values
), points AS (
    SELECT recipe_id, study_id, list(
        CASE WHEN isfinite(value) IS NOT TRUE OR data_lo IS NULL THEN 0.5 WHEN data_lo = data_hi THEN 0
             ELSE (if(is_logged, log10(greatest(value, 1e6)), value) - data_lo) / (data_hi - data_lo) END
        ORDER BY param_no) AS point
    FROM (SELECT DISTINCT * FROM recipes)
        UNPIVOT INCLUDE NULLS (value FOR param_name IN (COLUMNS('_(um|1percm3|ev)$')))
    JOIN parameters USING (param_name) LEFT JOIN axes USING (study_id, param_name)
    GROUP BY recipe_id, study_id
), tied AS (
    SELECT recipe_id, study_id, run_id, pce_pct,
        sqrt(list_sum([pow(pair[1] - pair[2], 2) FOR pair IN list_zip(point, [c1, c2, c3, c4, c5, c6, c7])])) AS apart
    FROM points LEFT JOIN search_coordinates USING (study_id)
    QUALIFY apart IS NULL OR apart <= min(apart) OVER (PARTITION BY recipe_id) + 1e-9
)
SELECT recipe_id, study_id, min(run_id) AS run_id, min(apart) AS distance, arg_min(pce_pct, run_id) AS pce_pct
FROM tied GROUP BY recipe_id, study_id
