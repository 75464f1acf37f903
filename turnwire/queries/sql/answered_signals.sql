-- The selected rows with the last answer of the news search.
WITH answers AS (
    SELECT * FROM judged_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY received_at DESC, response_id DESC) = 1
)
SELECT s.*, response_id, coalesce(len(entries), 0)::INT AS articles,
    CASE WHEN response_id IS NULL THEN 'no response' WHEN error_message IS NOT NULL THEN error_message
        WHEN NOT is_readable THEN 'unreadable response' END AS message,
    CASE WHEN message IS NOT NULL THEN 'error' WHEN articles > 0 THEN 'found' ELSE 'no_news' END AS status
FROM resolved_signals s LEFT JOIN answers a ON a.run_id = s.run_id AND a.symbol = s.symbol
