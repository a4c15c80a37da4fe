-- uses: clean_runs
SELECT run_id, study_id, COLUMNS('_(um|1percm3|ev)$') FROM clean_runs ANTI JOIN evaluations USING (study_id, run_id)
