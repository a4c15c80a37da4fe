-- uses: judged_runs
SELECT * EXCLUDE (simulation_failed, simulated_at, verdict) FROM judged_runs WHERE verdict = 'clean'
