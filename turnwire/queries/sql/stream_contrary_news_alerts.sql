SELECT symbol, article_id, lower(direction) AS direction, m.published_date, sentiment, title
FROM upsert_current_signals
JOIN normalize_names USING (company_name)
JOIN term_mentions m USING (term)
JOIN news_sentiment USING (article_id)
JOIN english_articles USING (article_id)
WHERE m.published_date - reversal_date::DATE BETWEEN 0 AND 7
    AND ((lower(direction) = 'up' AND sentiment < 0) OR (lower(direction) = 'down' AND sentiment > 0))
