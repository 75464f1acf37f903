WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, prompt_no ORDER BY called_at, call_id) AS attempt
    FROM (SELECT DISTINCT * FROM model_calls)
), finals AS (
    SELECT * FROM numbered
    WHERE attempt <= 3 AND outcome NOT IN ('quota', 'server_error', 'unavailable')
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, prompt_no)
)
SELECT run_id, prompt_no,
    CASE WHEN outcome IS NULL THEN 'exhausted' WHEN outcome = 'ok' THEN 'ok' ELSE 'error' END AS status,
    coalesce(attempt, 3)::INT AS attempts,
    CASE status WHEN 'ok' THEN coalesce(reply, '') WHEN 'error' THEN concat('An unexpected error occurred: ', reply)
        ELSE 'Content generation failed due to API errors after multiple retries.' END AS response
FROM sound_runs JOIN scan_prompts ON file_path = 'prompts/analysis.txt' LEFT JOIN finals USING (run_id, prompt_no)
