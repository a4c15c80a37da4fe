-- uses: clean_runs
SELECT study_id, * EXCLUDE (study_id, vmpp_v, jmpp_ma, limit_pct),
    count(*) OVER (PARTITION BY study_id, pce_pct) AS n_tied
FROM clean_runs
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY pce_pct DESC, run_id) = 1
