-- uses: search_convergence
SELECT study_id, count(*) AS n_evals, max(pce_pct) AS best_pce, last_gain AS best_n_eval,
    sum((n_eval > last_gain)::INT)::BIGINT AS evals_since_best, count(*) FILTER (is_improvement) AS n_improvements
FROM (SELECT *, max(n_eval) FILTER (is_improvement) OVER (PARTITION BY study_id) AS last_gain FROM search_convergence)
GROUP BY study_id, last_gain
