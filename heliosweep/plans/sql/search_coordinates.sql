-- uses: axis_values
WITH scaled AS (
    SELECT *, coalesce((on_axis - data_lo) / if(data_hi = data_lo, 1, data_hi - data_lo), 0.5) AS c FROM axis_values
)
SELECT run_id, study_id,
    max(c) FILTER (param_no = 1) AS c1, max(c) FILTER (param_no = 2) AS c2,
    max(c) FILTER (param_no = 3) AS c3, max(c) FILTER (param_no = 4) AS c4,
    max(c) FILTER (param_no = 5) AS c5, max(c) FILTER (param_no = 6) AS c6,
    max(c) FILTER (param_no = 7) AS c7,
    pce_pct
FROM scaled GROUP BY run_id, study_id, pce_pct
