-- The selected rows with their search terms.
SELECT s.*, if(l.run_id IS NULL, coalesce(company_name, ''), l.search_query) AS search_query,
    if(l.run_id IS NULL, 'name', 'lookup') AS origin
FROM selected_signals s LEFT JOIN parse_lookup_replies l ON l.run_id = s.run_id AND l.symbol = s.symbol
