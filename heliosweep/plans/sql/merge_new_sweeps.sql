-- uses: parsed_rows finite_runs
SELECT * EXCLUDE (further) FROM (
    SELECT * EXCLUDE (run_id, simulated_at) FROM finite_runs
    UNION BY NAME
    SELECT * EXCLUDE (file_id, block_no, written_at) FROM parsed_rows
)
