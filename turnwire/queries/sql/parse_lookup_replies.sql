SELECT run_id, entry ->> 'Symbol' AS symbol, entry_no::INT AS entry_no, entry ->> 'SearchQuery' AS search_query
FROM (
    SELECT run_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM judged_replies
    WHERE is_valid
)
WHERE symbol IS NOT NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY run_id, symbol)
