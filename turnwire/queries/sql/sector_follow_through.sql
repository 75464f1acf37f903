WITH moves AS (
    SELECT date_trunc('week', reversal_date)::DATE AS week_start, coalesce(sector, 'Unknown') AS sector,
        lower(direction) AS direction,
        100 * (last_close_price - reversal_price) / reversal_price * if(lower(direction) = 'up', 1, -1) AS move
    FROM typed_signals
    WHERE lower(direction) IN ('up', 'down') AND reversal_date IS NOT NULL AND reversal_price > 0
        AND last_close_price IS NOT NULL
)
SELECT week_start, sector, direction, count(*) AS signals, count(*) FILTER (move > 0) AS followed,
    followed / signals AS hit_rate, avg(move) AS mean_move_pct
FROM moves
GROUP BY week_start, sector, direction
