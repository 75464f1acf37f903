-- Each run's rows on its latest date, whatever its row limit, with their places in sheet order and as big movers.
SELECT s.*, desk, started_at, started_at::DATE AS run_date, run_mode, row_limit,
    list_contains(headers, 'Expected Magnitude %') AS has_magnitude,
    row_number() OVER (PARTITION BY run_id ORDER BY row_no)::INT AS sheet_pos,
    row_number() OVER (
        PARTITION BY run_id ORDER BY if(has_magnitude, expected_magnitude_pct, 0) DESC NULLS LAST, row_no
    )::INT AS mover_pos
FROM typed_signals s JOIN signal_runs USING (run_id) JOIN validate_runs USING (run_id)
WHERE bad_dates = 0 AND (reversal_date = latest_date OR NOT list_contains(headers, 'Reversal Date'))
