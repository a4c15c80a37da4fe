-- uses: finite_runs
SELECT * EXCLUDE (simulated_at) REPLACE (nullif(absorber, '') AS absorber, nullif(source_file, '') AS source_file)
FROM finite_runs
