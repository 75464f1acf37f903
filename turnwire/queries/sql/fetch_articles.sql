SELECT run_id, row_no, symbol, search_query, status, articles, message FROM answered_signals
