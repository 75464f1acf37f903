WITH marked AS (
    SELECT run_id, desk, url,
        rank() OVER (PARTITION BY desk, url ORDER BY started_at, run_id) > 1 AS is_known,
        title IS NOT NULL AND row_number() OVER (PARTITION BY response_id, title) > 1 AS is_repeat
    FROM scan_search_articles JOIN signal_runs USING (run_id)
)
SELECT run_id, desk, count(*) AS hits, count(DISTINCT url) AS distinct_urls,
    count(DISTINCT url) FILTER (is_known) AS known_urls, count(*) FILTER (is_repeat) AS repeated_titles
FROM marked
GROUP BY ALL
