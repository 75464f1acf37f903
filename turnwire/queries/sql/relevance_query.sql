SELECT run_id, pos, string_agg(piece, ' ' ORDER BY place) AS query_text
FROM (
    SELECT run_id, pos, unnest([search_query, company_name, symbol]) AS piece, unnest([1, 2, 3]) AS place
    FROM resolved_signals
)
WHERE piece <> ''
GROUP BY run_id, pos
