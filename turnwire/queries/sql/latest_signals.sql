SELECT run_id, row_no, symbol, reversal_date FROM latest_rows
