-- uses: iv_parameter_values parameters
-- The accepted blocks as runs. Parameters beyond the seven are gathered in one sorted list.
WITH last_lines AS (
    SELECT file_id, block_no, lower(clean_name) AS param_name, arg_max_null(param_value, line_no) AS value
    FROM iv_parameter_values GROUP BY ALL
), settings AS (
    SELECT file_id, block_no,
        max(value) FILTER (param_no = 1) AS absorber_thickness_um,
        max(value) FILTER (param_no = 2) AS absorber_shallow_acceptor_density_1percm3,
        max(value) FILTER (param_no = 3) AS buffer_thickness_um,
        max(value) FILTER (param_no = 4) AS buffer_shallow_donor_density_1percm3,
        max(value) FILTER (param_no = 5) AS absorber_bandgap_ev,
        max(value) FILTER (param_no = 6) AS absorber_defect_density_1percm3,
        max(value) FILTER (param_no = 7) AS htl_thickness_um,
        list(param_name || '=' || value ORDER BY param_name) FILTER (param_no IS NULL AND value IS NOT NULL) AS further
    FROM last_lines LEFT JOIN parameters USING (param_name) GROUP BY file_id, block_no
)
SELECT file_id, block_no, study_id, absorber, regexp_extract(file_path, '([^/]*)\.iv$', 1) AS source_file, step,
    settings.* EXCLUDE (file_id, block_no), voc_v, jsc_ma, ff_pct, pce_pct, vmpp_v, jmpp_ma,
    (pce_pct < 0) IS TRUE AS simulation_failed, written_at
FROM iv_blocks JOIN iv_files USING (file_id) LEFT JOIN settings USING (file_id, block_no)
WHERE status = 'accepted'
