WITH measured AS (
    SELECT run_id, row_no, unnest(['expected_magnitude_pct', 'expected_duration_days', 'hr1_value']) AS measure, symbol,
        unnest([expected_magnitude_pct, expected_duration_days, hr1_value]) AS measure_value
    FROM selected_signals
), fences AS (
    SELECT run_id, measure, quantile_cont(measure_value, 0.25) AS q1, quantile_cont(measure_value, 0.75) AS q3,
        round(if(measure = 'hr1_value', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)), 9) AS fence
    FROM measured
    GROUP BY run_id, measure
)
SELECT m.*, fence, EXISTS (SELECT 1 FROM top_articles t WHERE t.run_id = m.run_id AND t.row_no = m.row_no) AS has_news
FROM measured m JOIN fences USING (run_id, measure)
WHERE if(measure = 'hr1_value', measure_value < fence, measure_value > fence)
