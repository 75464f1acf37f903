SELECT run_id, row_no, symbol, search_query, origin FROM resolved_signals
