WITH cells AS (
    SELECT *, replace(cell_text, '*', '') AS cell FROM markdown_table_cells
), layouts AS (
    SELECT call_id, table_no, min(column_no) FILTER (lower(cell) = 'ticker') AS symbol_column,
        min(column_no) FILTER (lower(cell) = 'reversal potential') AS rating_column
    FROM cells
    WHERE is_header
    GROUP BY ALL
), rated AS (
    SELECT call_id, table_no, row_no, max(cell) FILTER (column_no = symbol_column) AS symbol,
        max(lower(cell)) FILTER (column_no = rating_column) AS word
    FROM cells JOIN layouts USING (call_id, table_no)
    WHERE NOT is_header AND rating_column IS NOT NULL
    GROUP BY ALL
)
SELECT call_id, table_no, row_no, run_id, symbol,
    CASE word WHEN 'high' THEN 'High' WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low' END AS rating,
    EXISTS (SELECT 1 FROM signal_rows s WHERE s.run_id = c.run_id AND s.symbol = r.symbol) AS in_workbook
FROM rated r JOIN (SELECT DISTINCT call_id, run_id FROM model_calls) c USING (call_id)
WHERE symbol <> ''
