-- The section of its run's digest that each selected row gets.
WITH entries AS (
    SELECT response_id, string_agg(digest_line, '' ORDER BY article_no) AS lines FROM scan_search_articles GROUP BY ALL
)
SELECT run_id, pos, symbol, response_id, articles, coalesce(symbol, 'Unknown') AS shown,
    coalesce(search_query, 'None') AS term,
    CASE status
        WHEN 'found' THEN printf(E'\n## News for %s (%s)\n%s', shown, term, lines)
        WHEN 'no_news' THEN printf(E'\n## No news found for %s (%s)\n', shown, term)
        ELSE printf(E'\nError fetching news for %s: %s\n', shown, message) END AS section
FROM answered_signals LEFT JOIN entries USING (response_id)
