SELECT run_id, row_no, symbol, term,
    CASE WHEN term IS NULL THEN 'no_term' WHEN count(article_id) = 0 THEN 'no_news' ELSE 'found' END AS status,
    count(article_id) AS articles, count(DISTINCT source_name) AS outlets, max(m.published_date) AS latest_date
FROM searching_signals LEFT JOIN match_news m USING (term, as_of) LEFT JOIN english_articles USING (article_id)
GROUP BY run_id, row_no, symbol, term
