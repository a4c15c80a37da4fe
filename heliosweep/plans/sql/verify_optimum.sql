-- uses: search_savings best_device_per_study
SELECT *, bool_and(passed) OVER (PARTITION BY study_id) AS is_confirmed
FROM (
    SELECT s.study_id, check_name, expected, actual, actual - expected AS deviation,
        coalesce(CASE WHEN width IS NULL THEN deviation >= -0.5 ELSE abs(deviation) < width::DOUBLE END, false) AS passed
    FROM search_savings s
    LEFT JOIN finite_runs c ON c.study_id = s.study_id AND c.run_id = s.best_run_id
    LEFT JOIN best_device_per_study b ON b.study_id = s.study_id,
    LATERAL (VALUES
        ('pce_pct', s.best_pce, b.pce_pct, 0.001),
        ('voc_v', c.voc_v, b.voc_v, 0.002),
        ('jsc_ma', c.jsc_ma, b.jsc_ma, 0.05),
        ('ff_pct', c.ff_pct, b.ff_pct, 0.05),
        ('buffer_thickness_um', c.buffer_thickness_um, b.buffer_thickness_um, 0.05),
        ('buffer_shallow_donor_density_1percm3',
            log10(nullif(greatest(c.buffer_shallow_donor_density_1percm3, 0), 0)),
            log10(nullif(greatest(b.buffer_shallow_donor_density_1percm3, 0), 0)), NULL)
    ) checks(check_name, expected, actual, width)
    WHERE s.best_pce IS NOT NULL
)
