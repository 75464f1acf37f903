SELECT run_id, pos, coalesce(symbol, '') AS symbol, coalesce(company_name, '') AS company_name,
    coalesce(reversal_date::DATE::VARCHAR, '') AS reversal_date, coalesce(direction, '') AS direction,
    coalesce(p.plain, '') AS reversal_price, coalesce(h.plain, '') AS hr1_value,
    coalesce(c.plain, '') AS last_close_price
FROM selected_signals
LEFT JOIN plain_decimals p ON p.shortest = reversal_price::VARCHAR
LEFT JOIN plain_decimals h ON h.shortest = hr1_value::VARCHAR
LEFT JOIN plain_decimals c ON c.shortest = last_close_price::VARCHAR
