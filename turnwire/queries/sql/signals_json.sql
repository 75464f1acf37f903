WITH entries AS (
    SELECT run_id, pos, '{' || concat_ws(',',
        if(list_has_any(headers, ['Symbol', 'Ticker']), json_object('Symbol', s.symbol)::VARCHAR, NULL)[2:-2],
        if('Company Name' IN headers, json_object('Company Name', s.company_name)::VARCHAR, NULL)[2:-2],
        if('Reversal Date' IN headers, json_object('Reversal Date', s.reversal_date)::VARCHAR, NULL)[2:-2],
        if('Direction' IN headers, json_object('Direction', s.direction)::VARCHAR, NULL)[2:-2],
        if('Reversal Price' IN headers, '"Reversal Price":' || coalesce(nullif(l.reversal_price, ''), 'null'), NULL),
        if('HR1 Value' IN headers, '"HR1 Value":' || coalesce(nullif(l.hr1_value, ''), 'null'), NULL),
        if('Last Close Price' IN headers,
            '"Last Close Price":' || coalesce(nullif(l.last_close_price, ''), 'null'), NULL),
        (json_object('SearchQuery', search_query)::VARCHAR)[2:-2]) || '}' AS entry
    FROM resolved_signals s JOIN signal_listing l USING (run_id, pos) JOIN signal_runs USING (run_id)
)
SELECT run_id, count(pos) AS selected_rows, concat('[', string_agg(entry, ',' ORDER BY pos), ']') AS data_json
FROM sound_runs LEFT JOIN entries USING (run_id)
GROUP BY run_id
