-- uses: saved_model_metrics
SELECT target, family, count(*) AS n_folds, avg(r2) AS r2_mean, stddev_pop(r2) AS r2_std,
    avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std, avg(mae) AS mae_mean,
    row_number() OVER (
        PARTITION BY target ORDER BY avg(r2) DESC NULLS LAST, family <> 'forest', family <> 'boosted', family
    ) = 1 AS is_best
FROM saved_model_metrics GROUP BY target, family
