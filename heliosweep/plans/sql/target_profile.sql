-- uses: clean_runs
SELECT study_id, target, count(*) AS n_runs, count(value) AS n_values, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value, stddev_pop(value) AS std_value
FROM clean_runs UNPIVOT INCLUDE NULLS (value FOR target IN (voc_v, jsc_ma, ff_pct, pce_pct))
GROUP BY study_id, target
