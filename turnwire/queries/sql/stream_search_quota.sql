SELECT coalesce(desk, 'Unknown') AS desk, received_at::DATE AS request_date, count(*) AS requests,
    count(error_message) AS errors, min(received_at) FILTER (error_message IS NOT NULL) AS first_error_at,
    count(*) > 100 AS over_quota
FROM search_responses LEFT JOIN signal_runs USING (run_id)
GROUP BY ALL
