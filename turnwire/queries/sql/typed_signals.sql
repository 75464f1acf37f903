-- Signal rows with their date parsed and only finite numbers.
SELECT run_id, row_no, symbol, company_name, direction, sector, expected_duration_days, remaining_days,
    reversal_date AS date_text,
    CASE
        WHEN regexp_matches(reversal_date, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match(reversal_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
            THEN try_strptime(reversal_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
    END AS reversal_date,
    if(isfinite(reversal_price), reversal_price, NULL) AS reversal_price,
    if(isfinite(hr1_value), hr1_value, NULL) AS hr1_value,
    if(isfinite(last_close_price), last_close_price, NULL) AS last_close_price,
    if(isfinite(expected_magnitude_pct), expected_magnitude_pct, NULL) AS expected_magnitude_pct,
    if(isfinite(remaining_magnitude_pct), remaining_magnitude_pct, NULL) AS remaining_magnitude_pct
FROM signal_rows
