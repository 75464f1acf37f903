SELECT run_id, row_no, date_text, reversal_date, date_text IS NOT NULL AND reversal_date IS NULL AS bad_date
FROM typed_signals
