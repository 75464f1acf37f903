-- The selected rows with all their columns.
SELECT *, if(run_mode = 'big_movers', mover_pos, sheet_pos) AS pos
FROM latest_rows
WHERE if(run_mode = 'big_movers' AND has_magnitude, pos <= 10, true) AND pos <= coalesce(row_limit, pos)
