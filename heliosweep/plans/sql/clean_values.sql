-- uses: clean_runs parameters
-- One row per clean run and parameter.
SELECT run_id, study_id, pce_pct, parameters.*, value
FROM clean_runs UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_(um|1percm3|ev)$')))
JOIN parameters ON name = param_name
