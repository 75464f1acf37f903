SELECT run_id, row_no, pos, symbol, company_name, reversal_date, direction, reversal_price, hr1_value, last_close_price
FROM selected_signals
