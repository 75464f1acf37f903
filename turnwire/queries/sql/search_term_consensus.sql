SELECT symbol, first(search_query ORDER BY n DESC, search_query) AS search_query, max(n) AS votes,
    sum(n)::BIGINT AS total_votes, count(*) AS variants, max(n) / sum(n) AS agreement
FROM (SELECT symbol, search_query, count(*) AS n FROM parse_lookup_replies WHERE search_query <> '' GROUP BY ALL)
GROUP BY symbol
