-- uses: judged_runs
SELECT study_id, count(*) OVER study AS n_clean, run_id, voc_v, jsc_ma, ff_pct, pce_pct, simulated_at
FROM judged_runs WHERE verdict = 'clean'
WINDOW study AS (PARTITION BY study_id) QUALIFY row_number() OVER (study ORDER BY pce_pct DESC, run_id) = 1
