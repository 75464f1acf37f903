WITH pairs AS (
    SELECT run_id, desk, lag(run_id) OVER (PARTITION BY desk ORDER BY created_at, run_id) AS previous_run_id
    FROM clean_tokens JOIN signal_runs USING (run_id) JOIN report_documents USING (run_id)
), tokens AS (
    SELECT run_id AS source, unnest(regexp_extract_all(cleaned_text, '\S+')) AS token FROM clean_tokens
), counts AS (
    SELECT run_id, token, count(*) FILTER (source = run_id) AS a, count(*) FILTER (source <> run_id) AS b,
        if(a * b > 0, 1, 1 + ln(1.5)) AS idf
    FROM (SELECT run_id, unnest([run_id, previous_run_id]) AS source FROM pairs) JOIN tokens USING (source)
    GROUP BY run_id, token
)
SELECT run_id, desk, previous_run_id, if(previous_run_id IS NULL, NULL, count(*) FILTER (a * b > 0)) AS shared_terms,
    CASE WHEN shared_terms = 0 THEN 0
        WHEN shared_terms > 0 THEN sum(a * b) / sqrt(sum((a * idf) ^ 2) * sum((b * idf) ^ 2)) END AS similarity
FROM pairs LEFT JOIN counts USING (run_id)
GROUP BY run_id, desk, previous_run_id
