-- uses: finite_runs
SELECT finite_runs.*,
    CASE WHEN isfinite(sq_limit_pct) THEN sq_limit_pct ELSE 33 END AS limit_pct,
    CASE WHEN simulation_failed THEN 'flagged'
         WHEN pce_pct IS NULL THEN 'no_pce'
         WHEN pce_pct < 0 THEN 'negative'
         WHEN pce_pct > limit_pct THEN 'above_limit'
         ELSE 'clean' END AS verdict
FROM finite_runs LEFT JOIN absorbers ON finite_runs.absorber = absorbers.absorber
