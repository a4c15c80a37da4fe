-- uses: factorial_design judged_runs
WITH violations AS (
    SELECT study_id, count(*) AS n_rows,
        count(*) FILTER (voc_v + jsc_ma + ff_pct + pce_pct IS NULL) AS missing_target,
        count(*) FILTER (pce_pct < 0) AS negative_pce,
        count(*) FILTER (pce_pct > limit_pct) AS above_limit,
        count(*) FILTER (ff_pct NOT BETWEEN 0 AND 100) AS ff_range,
        count(*) FILTER (absorber_thickness_um NOT BETWEEN 0.09 AND 1.51) AS absorber_thickness,
        count(*) FILTER (buffer_thickness_um NOT BETWEEN 0.01 AND 0.21) AS buffer_thickness,
        count(*) FILTER (absorber_shallow_acceptor_density_1percm3 NOT BETWEEN 10 ** 12.9 AND 10 ** 18.1)
            AS acceptor_density,
        count(*) FILTER (buffer_shallow_donor_density_1percm3 NOT BETWEEN 10 ** 14.9 AND 10 ** 18.1) AS donor_density,
        abs(count(*) - coalesce(any_value(n_planned), 0)) AS row_count
    FROM judged_runs
    LEFT JOIN (SELECT study_id, count(*) AS n_planned FROM factorial_design GROUP BY study_id) USING (study_id)
    GROUP BY study_id
)
SELECT study_id, rule_name, n_rows, n_violations, n_violations = 0 AS passed
FROM violations UNPIVOT (n_violations FOR rule_name IN (COLUMNS(* EXCLUDE (study_id, n_rows))))
