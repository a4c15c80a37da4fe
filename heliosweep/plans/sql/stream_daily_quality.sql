-- uses: judged_runs
SELECT make_timestamp(epoch_us(simulated_at))::DATE AS run_date, absorber, count(*) AS n_runs,
    count(*) FILTER (verdict IN ('flagged', 'no_pce', 'negative')) AS n_failed,
    count(*) FILTER (verdict = 'above_limit') AS n_above_limit,
    count(*) FILTER (verdict = 'clean') AS n_clean,
    avg(pce_pct) FILTER (verdict = 'clean') AS mean_pce,
    max(pce_pct) FILTER (verdict = 'clean') AS max_pce
FROM judged_runs GROUP BY ALL
