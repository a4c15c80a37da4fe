-- uses: parsed_rows finite_runs
SELECT study_id, source_file, step,
    CASE WHEN count(file_id) OVER versions = 0 THEN 'kept'
         WHEN count(run_id) OVER versions = 0 THEN 'inserted' ELSE 'replaced' END AS origin,
    absorber, COLUMNS('_(um|1percm3|ev|v|ma|pct)$'), simulation_failed
FROM (FROM finite_runs UNION ALL BY NAME FROM parsed_rows)
WHERE source_file IS NOT NULL AND step >= 0
WINDOW versions AS (PARTITION BY study_id, source_file, step)
QUALIFY row_number() OVER (versions ORDER BY written_at DESC NULLS LAST, file_id DESC, block_no DESC, run_id DESC) = 1
