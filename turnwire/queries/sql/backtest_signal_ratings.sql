WITH closes AS (
    SELECT symbol, started_at::DATE AS day, last_close_price AS close
    FROM typed_signals JOIN signal_runs USING (run_id)
    WHERE last_close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY started_at DESC, run_id DESC, row_no) = 1
), weekdays AS (
    SELECT day::DATE AS day
    FROM (
        SELECT unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY)) AS day
        FROM signal_runs
    )
    WHERE isodow(day) <= 5
), rated AS (
    SELECT run_id, row_no, s.symbol, potential, lower(direction) AS direction, reversal_price, expected_magnitude_pct,
        remaining_days, started_at::DATE AS run_day
    FROM selected_signals s JOIN reversal_potential USING (run_id, row_no)
    WHERE s.symbol IS NOT NULL AND lower(s.direction) IN ('up', 'down')
        AND reversal_price > 0 AND expected_magnitude_pct > 0 AND remaining_days > 0
), horizons AS (
    SELECT * FROM rated LEFT JOIN weekdays ON day > run_day
    QUALIFY row_number() OVER (PARTITION BY run_id, row_no ORDER BY day) <= remaining_days
), moves AS (
    SELECT *, if(direction = 'up', 1, -1) * (100 * (close - reversal_price) / reversal_price) AS move
    FROM horizons LEFT JOIN closes USING (symbol, day)
)
SELECT run_id, row_no, symbol, potential, count(close) AS closes, max(move) AS best_move_pct,
    min(day) FILTER (round(move, 9) >= expected_magnitude_pct) AS reached_on,
    CASE WHEN reached_on IS NOT NULL THEN 'reached' WHEN count(day) < remaining_days THEN 'open'
        WHEN count(close) = 0 THEN 'unknown' ELSE 'missed' END AS outcome
FROM moves
GROUP BY run_id, row_no, symbol, potential, remaining_days
