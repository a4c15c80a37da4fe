WITH entries AS (
    SELECT DISTINCT study_id, n_eval, run_id, CASE WHEN isfinite(pce_pct) THEN pce_pct END AS pce_pct FROM evaluations
)
SELECT *, max(pce_pct) OVER log AS best_pce,
    (pce_pct > coalesce(max(pce_pct) OVER (log ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-inf')) IS TRUE
        AS is_improvement
FROM entries WINDOW log AS (PARTITION BY study_id ORDER BY n_eval)
