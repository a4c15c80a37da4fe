-- uses: parsed_rows
SELECT * EXCLUDE (further, written_at) FROM parsed_rows
