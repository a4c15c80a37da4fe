-- uses: finite_runs
SELECT run_id, study_id, source_file, row_number() OVER (sweep ORDER BY step, run_id) AS row_no,
    count(*) OVER sweep AS n_rows, step, voc_v, jsc_ma, ff_pct, pce_pct
FROM finite_runs WINDOW sweep AS (PARTITION BY study_id, source_file) QUALIFY row_no <= 5
