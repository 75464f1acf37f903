WITH last_ratings AS (
    SELECT run_id, symbol, last(rating ORDER BY called_at, call_id, table_no, row_no) AS rating
    FROM model_ratings JOIN model_calls USING (call_id, run_id)
    WHERE rating IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT date_trunc('week', started_at)::DATE AS week_start, potential, coalesce(rating, 'Unrated') AS model_rating,
        count(*) AS signals
    FROM reversal_potential JOIN signal_runs USING (run_id) LEFT JOIN last_ratings USING (run_id, symbol)
    GROUP BY ALL
)
SELECT *, signals / sum(signals) OVER (PARTITION BY week_start, potential) AS share FROM cells
