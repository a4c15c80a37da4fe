-- uses: clean_runs
SELECT study_id, arg_min_null(absorber, run_id) AS absorber FROM clean_runs GROUP BY study_id
