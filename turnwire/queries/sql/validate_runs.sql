WITH marked AS (
    SELECT *, reversal_date = max(reversal_date) OVER (PARTITION BY run_id) AS is_latest,
        count(*) OVER (PARTITION BY run_id, reversal_date, symbol) AS copies
    FROM typed_signals
), totals AS (
    SELECT run_id, row_limit, headers, count(row_no) AS loaded_rows,
        count(row_no) FILTER (date_text IS NULL) AS null_dates,
        count(date_text) FILTER (reversal_date IS NULL) AS bad_dates,
        max(reversal_date) AS latest_date,
        count(*) FILTER (is_latest) AS latest_rows,
        count(DISTINCT symbol) FILTER (is_latest AND copies > 1) AS repeated_symbols
    FROM signal_runs LEFT JOIN marked USING (run_id)
    GROUP BY ALL
)
SELECT run_id, CASE WHEN bad_dates > 0 THEN 'bad_date' WHEN row_limit < 0 THEN 'bad_limit' ELSE 'ok' END AS status,
    loaded_rows, null_dates, bad_dates, latest_date, latest_rows, repeated_symbols,
    coalesce(array_to_string(list_filter(
        ['Symbol', 'Company Name', 'Reversal Date', 'Direction', 'Reversal Price', 'HR1 Value', 'Last Close Price'],
        lambda h: NOT list_contains(headers, h) AND NOT (h = 'Symbol' AND list_contains(headers, 'Ticker'))
    ), ', '), '') AS missing_headers
FROM totals
