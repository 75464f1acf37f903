WITH entries AS (
    SELECT watchlist, symbol, first(company_name ORDER BY entry_no) AS company_name
    FROM scan_watchlists
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT e.*, count(DISTINCT s.run_id) AS selected_runs, count(DISTINCT s.desk) AS desks, c.reversal_date, c.direction,
    c.last_close_price
FROM entries e LEFT JOIN selected_signals s USING (symbol) LEFT JOIN upsert_current_signals c USING (symbol)
GROUP BY ALL
