-- uses: judged_runs
SELECT study_id, source_file, count(*) AS n_runs,
    count(*) FILTER (verdict = 'flagged') AS n_flagged,
    count(*) FILTER (verdict = 'no_pce') AS n_no_pce,
    count(*) FILTER (verdict = 'negative') AS n_negative,
    count(*) FILTER (verdict = 'above_limit') AS n_above_limit,
    count(*) FILTER (verdict = 'clean') AS n_clean,
    100 * (n_runs - n_clean) / n_runs AS removed_pct
FROM judged_runs GROUP BY study_id, source_file
