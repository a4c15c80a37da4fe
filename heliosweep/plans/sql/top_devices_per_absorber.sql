-- uses: clean_runs
WITH settings AS (
    FROM (SELECT *, list_value(*COLUMNS('_(um|1percm3|ev)$')) AS setting FROM clean_runs)
    QUALIFY row_number() OVER (PARTITION BY absorber, setting ORDER BY pce_pct DESC, run_id) = 1
)
SELECT run_id, absorber, row_number() OVER (PARTITION BY absorber ORDER BY pce_pct DESC, run_id) AS device_rank,
    study_id, COLUMNS('_(um|1percm3|ev)$'), voc_v, jsc_ma, ff_pct, pce_pct
FROM settings QUALIFY device_rank <= 10
