-- uses: model_predictions
SELECT id AS run_id, * EXCLUDE (kind, id) FROM model_predictions WHERE kind = 'run'
