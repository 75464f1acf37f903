WITH counts AS (
    SELECT run_id, count(row_no) AS signals, count(*) FILTER (potential = 'High') AS high_signals,
        count(*) FILTER (potential = 'Medium') AS medium_signals, count(*) FILTER (potential = 'Low') AS low_signals,
        count(*) FILTER (flagged) AS flagged_signals
    FROM sound_runs LEFT JOIN reversal_potential USING (run_id) LEFT JOIN move_validation USING (run_id, row_no)
    GROUP BY run_id
)
SELECT c.*, (SELECT count(DISTINCT o.row_no) FROM signal_outliers o WHERE o.run_id = c.run_id) AS outlier_signals,
    (SELECT if(sum(down_signals) > 0, min(sector) FILTER (pressure_rank = 1), NULL)
        FROM sector_pressure p WHERE p.run_id = c.run_id) AS pressured_sector,
    t.row_no AS best_row_no, t.symbol AS best_symbol
FROM counts c LEFT JOIN top_setups t ON t.run_id = c.run_id AND t.setup_rank = 1
