-- uses: axis_values study_absorbers
WITH axes AS (
    SELECT DISTINCT study_id, param_name, if(is_logged, 'log10_', '') || param_name AS feature,
        is_logged, data_lo, data_hi
    FROM axis_values WHERE value IS NOT NULL
)
SELECT axes.*, coalesce(lo, data_lo) AS lo, coalesce(hi, data_hi) AS hi, param_bounds.lo IS NOT NULL AS is_overridden
FROM axes JOIN study_absorbers USING (study_id) LEFT JOIN param_bounds USING (absorber, feature)
