-- uses: model_predictions
SELECT recipe_id, study_id, pred_voc_v, pred_jsc_ma, pred_ff_pct, pred_pce_pct, study_best,
    (pred_pce_pct > study_best) IS TRUE AS is_promising
FROM (SELECT DISTINCT recipe_id, study_id FROM recipes)
LEFT JOIN (FROM model_predictions WHERE kind = 'recipe' AND family = 'boosted') ON id = recipe_id
LEFT JOIN (SELECT study_id, max(pce_pct) AS study_best FROM clean_runs GROUP BY study_id) USING (study_id)
