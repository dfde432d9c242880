SELECT started_at::DATE AS test_date,
    count(*) AS runs_per_day,
    avg(pass_rate_pct) AS avg_pass_rate,
    min(pass_rate_pct) AS min_pass_rate,
    count(*) FILTER (failed_tests > 0) AS failed_runs,
    avg(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS avg_duration_sec
FROM ({{check_run_summary}}), run
WHERE started_at BETWEEN as_of - INTERVAL 1 MONTH AND as_of
GROUP BY test_date
