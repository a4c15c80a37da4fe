-- uses: clean_runs parameters
-- Every saved model applied to every clean run and recipe, by walking down its trees.
WITH RECURSIVE settings AS (
    SELECT 'run' AS kind, run_id AS id, list_value(*COLUMNS('_(um|1percm3|ev)$')) AS x FROM clean_runs
    UNION
    SELECT 'recipe', recipe_id, list_value(*COLUMNS('_(um|1percm3|ev)$')) FROM recipes
), tree_nodes AS (
    FROM (SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM model_trees)
    LEFT JOIN parameters ON feature = param_name
), walk AS (
    SELECT kind, id, x, tree_id, 0 AS node FROM settings, model_trees
    UNION ALL
    SELECT kind, id, x, tree_id, if(isfinite(x[param_no]) AND x[param_no] > threshold, right_child, left_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NOT NULL
)
SELECT kind, id, family,
    sum(weight * leaf_value) FILTER (target = 'voc_v') AS pred_voc_v,
    sum(weight * leaf_value) FILTER (target = 'jsc_ma') AS pred_jsc_ma,
    sum(weight * leaf_value) FILTER (target = 'ff_pct') AS pred_ff_pct,
    sum(weight * leaf_value) FILTER (target = 'pce_pct') AS pred_pce_pct
FROM walk JOIN tree_nodes USING (tree_id, node) JOIN model_trees USING (tree_id)
WHERE feature IS NULL GROUP BY kind, id, family
