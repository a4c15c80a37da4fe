-- uses: saved_model_predictions
WITH pairs AS (
    SELECT study_id, family, unnest(['voc_v', 'jsc_ma', 'ff_pct', 'pce_pct']) AS target,
        unnest([voc_v, jsc_ma, ff_pct, pce_pct]) AS actual,
        actual - unnest([pred_voc_v, pred_jsc_ma, pred_ff_pct, pred_pce_pct]) AS miss
    FROM saved_model_predictions JOIN clean_runs USING (run_id)
)
SELECT study_id, target, family, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT actual) > 1 THEN 1 - sum(miss * miss) / (count(*) * var_pop(actual)) END AS r2,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM pairs WHERE miss IS NOT NULL GROUP BY study_id, target, family
