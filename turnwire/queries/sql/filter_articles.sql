SELECT article_id, published_date, title, source_name, url
FROM english_articles
WHERE EXISTS (SELECT 1 FROM searching_signals WHERE term IS NOT NULL AND published_date BETWEEN as_of - 7 AND as_of)
