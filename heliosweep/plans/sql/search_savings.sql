-- uses: stream_search_progress clean_runs
SELECT study_id, n_evals, coalesce(n_clean, 0) AS n_candidates, best_n_eval, run_id AS best_run_id, best_pce,
    voc_v, jsc_ma, ff_pct, true_max, true_max - best_pce AS gap, 100 * (1 - n_evals / n_clean) AS savings_pct
FROM stream_search_progress
LEFT JOIN (SELECT study_id, n_eval AS best_n_eval, run_id FROM search_convergence) USING (study_id, best_n_eval)
LEFT JOIN finite_runs USING (study_id, run_id)
LEFT JOIN (SELECT study_id, count(*) AS n_clean, max(pce_pct) AS true_max FROM clean_runs GROUP BY ALL) USING (study_id)
