-- uses: search_space_bounds
WITH studies AS (
    SELECT study_id, absorber, list(feature ORDER BY param_no) AS features
    FROM search_space_bounds JOIN parameters USING (param_name) JOIN study_absorbers USING (study_id) GROUP BY ALL
), pairs AS (
    SELECT study_id, feature AS bound_name, list_contains(features, feature) AS is_exact,
        if(is_exact, [feature], [f FOR f IN features IF contains(f, string_split(feature, '_')[-1])]) AS matches
    FROM studies JOIN param_bounds USING (absorber)
)
SELECT study_id, bound_name, matches[1] AS matched_feature, len(matches) AS n_candidates,
    CASE WHEN is_exact THEN 'exact' WHEN n_candidates = 0 THEN 'unmatched'
         WHEN n_candidates = 1 THEN 'fallback' ELSE 'ambiguous' END AS status
FROM pairs
