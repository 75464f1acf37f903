SELECT desk, run_date AS to_date, search_query, run_date - 7 AS from_date, count(*) AS rows_served,
    count(DISTINCT run_id) AS runs_served,
    row_number() OVER (PARTITION BY desk, run_date ORDER BY min((started_at, run_id, pos)))::INT AS request_no,
    request_no <= 100 AS within_quota
FROM resolved_signals
WHERE search_query <> ''
GROUP BY desk, run_date, search_query
