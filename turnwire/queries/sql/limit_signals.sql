SELECT run_id, row_no, sheet_pos AS pos, symbol, company_name, reversal_date, direction, reversal_price, hr1_value,
    last_close_price
FROM latest_rows
WHERE sheet_pos <= 2
