WITH attempts(service, call_date, run_id, failed) AS (
    SELECT 'search', received_at::DATE, run_id, NOT is_ok FROM judged_responses
    UNION ALL SELECT 'lookup', received_at::DATE, run_id, NOT is_valid FROM judged_replies
    UNION ALL SELECT 'analysis', called_at::DATE, run_id, outcome <> 'ok' FROM (SELECT DISTINCT * FROM model_calls)
)
SELECT service, call_date, count(*) AS calls, count(*) FILTER (failed) AS failed_calls,
    failed_calls / calls AS failure_rate, count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (failed) AS affected_runs
FROM attempts
GROUP BY service, call_date
