-- All stored runs, with NaN and infinities as null.
SELECT run_id, study_id, absorber, source_file, step,
    CASE WHEN isfinite(COLUMNS('_(um|1percm3|ev|v|ma|pct)$')) THEN COLUMNS('_(um|1percm3|ev|v|ma|pct)$') END,
    simulation_failed, simulated_at
FROM sweep_runs
