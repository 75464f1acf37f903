SELECT run_id, row_no, mover_pos AS pos, symbol, expected_magnitude_pct
FROM latest_rows
WHERE mover_pos <= 10 OR NOT has_magnitude
