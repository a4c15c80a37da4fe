-- uses: clean_values
-- Each clean value on its study's search axis, with the ends of that axis.
SELECT *, min(on_axis) OVER axis AS data_lo, max(on_axis) OVER axis AS data_hi
FROM (
    SELECT *,
        (may_be_logged AND min(value) OVER axis > 0 AND max(value) OVER axis / min(value) OVER axis > 100) IS TRUE
            AS is_logged,
        CASE WHEN is_logged AND value IS NOT NULL THEN log10(greatest(value, 1e6)) ELSE value END AS on_axis
    FROM clean_values WINDOW axis AS (PARTITION BY study_id, param_no)
)
WINDOW axis AS (PARTITION BY study_id, param_no)
