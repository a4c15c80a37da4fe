-- uses: finite_runs
SELECT first_run_id AS run_id, study_id, last_run_id, n_copies FROM (
    SELECT * EXCLUDE (run_id, simulated_at),
        min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS n_copies
    FROM finite_runs GROUP BY ALL
)
