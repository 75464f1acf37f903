WITH days AS (
    SELECT symbol, reversal_date::DATE AS day, mode(lower(direction)) AS pointed
    FROM typed_signals
    WHERE symbol IS NOT NULL AND reversal_date IS NOT NULL AND lower(direction) IN ('up', 'down')
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (lower(direction) = 'up') <> count(*)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day)
        - row_number() OVER (PARTITION BY symbol, pointed ORDER BY day) AS island
    FROM days
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY min(day))::INT AS streak_no, pointed AS direction,
    min(day) AS first_day, max(day) AS last_day, count(*) AS signal_days
FROM islands
GROUP BY symbol, pointed, island
