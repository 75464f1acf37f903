SELECT symbol, run_id, row_no, company_name, reversal_date, direction, reversal_price, last_close_price,
    remaining_magnitude_pct, remaining_days
FROM typed_signals JOIN signal_runs USING (run_id)
WHERE symbol IS NOT NULL AND reversal_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol ORDER BY reversal_date DESC, started_at DESC, run_id DESC, row_no DESC)
