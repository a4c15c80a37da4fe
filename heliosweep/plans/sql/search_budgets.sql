-- uses: clean_values
SELECT study_id, count(DISTINCT run_id) AS n_runs, count(DISTINCT param_no) FILTER (value IS NOT NULL) AS n_axes,
    least(n_runs, 600, greatest(100, 50 * n_axes, n_runs // 30)) AS n_init,
    least(n_runs - n_init, 300, greatest(100, 30 * n_axes, n_runs // 60)) AS n_guided
FROM clean_values GROUP BY study_id
