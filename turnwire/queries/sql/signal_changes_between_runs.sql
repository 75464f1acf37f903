WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY desk ORDER BY started_at, run_id) AS previous_run_id FROM sound_runs
), directions AS (
    SELECT run_id, symbol, first(lower(direction) ORDER BY pos) AS direction
    FROM selected_signals
    WHERE symbol IS NOT NULL
    GROUP BY ALL
), present AS (
    SELECT p.*, symbol, direction FROM pairs p JOIN directions d ON d.run_id = p.run_id
), past AS (
    SELECT p.*, symbol, direction FROM pairs p JOIN directions d ON d.run_id = p.previous_run_id
)
SELECT run_id, symbol, coalesce(a.previous_run_id, b.previous_run_id) AS previous_run_id,
    CASE WHEN b.run_id IS NULL THEN 'new' WHEN a.run_id IS NULL THEN 'dropped'
        WHEN (a.direction = 'up' AND b.direction = 'down') OR (a.direction = 'down' AND b.direction = 'up')
        THEN 'flipped' ELSE 'kept' END AS change_kind,
    a.direction, b.direction AS previous_direction
FROM present a FULL JOIN past b USING (run_id, symbol)
