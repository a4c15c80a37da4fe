-- uses: factorial_design judged_runs
SELECT factorial_design.*, count(run_id) AS n_stored, if(count(run_id) = 0, 'not_stored', 'unusable') AS reason
FROM factorial_design LEFT JOIN judged_runs USING (study_id, source_file, step)
GROUP BY ALL HAVING count(*) FILTER (verdict = 'clean') = 0
