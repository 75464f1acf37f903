WITH sectors AS (
    SELECT run_id, coalesce(sector, 'Unknown') AS sector, count(*) AS signals,
        count(*) FILTER (lower(direction) = 'down') AS down_signals, down_signals / signals AS down_share,
        avg(expected_magnitude_pct) FILTER (lower(direction) = 'down') AS mean_down_magnitude
    FROM selected_signals
    GROUP BY 1, 2
), catalysts AS (
    SELECT run_id, coalesce(sector, 'Unknown') AS sector, catalyst, count(*) AS uses
    FROM selected_signals JOIN weighed_articles USING (run_id, row_no)
    WHERE catalyst IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, dense_rank() OVER (
        PARTITION BY run_id ORDER BY down_share DESC, round(mean_down_magnitude, 9) DESC NULLS LAST
    )::INT AS pressure_rank, catalyst
FROM sectors s
LEFT JOIN (SELECT run_id, sector, first(catalyst ORDER BY uses DESC, catalyst) AS catalyst FROM catalysts GROUP BY ALL)
    USING (run_id, sector)
