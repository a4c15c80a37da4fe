-- uses: clean_values
WITH features AS (
    SELECT study_id, param_no, param_name, count(*) - count(value) AS n_missing,
        min(value) AS raw_min, max(value) AS raw_max,
        may_be_logged AND n_missing = 0 AND raw_min > 0 AS is_logged,
        if(is_logged, 'log10_', '') || param_name AS feature
    FROM clean_values GROUP BY study_id, param_no, param_name, may_be_logged HAVING count(value) > 0
)
SELECT study_id, param_name, feature,
    row_number() OVER (PARTITION BY study_id ORDER BY is_logged, param_no) AS feature_no,
    feature.replace('log10_', 'log₁₀ ').replace('_', ' ').replace('um', '(µm)').replace('1cm3', '(cm⁻³)')
        .replace('cm3', '(cm⁻³)').replace('eV', '(eV)').replace('pct', '(%)') AS display_name,
    is_logged, n_missing, raw_min, raw_max,
    if(is_logged, log10(raw_min), raw_min) AS feature_min, if(is_logged, log10(raw_max), raw_max) AS feature_max
FROM features
