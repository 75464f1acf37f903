-- Each selected row's top articles; the stance is positive for a supporting and negative for an opposing one.
SELECT t.*, catalyst, sentiment * CASE lower(direction) WHEN 'up' THEN 1 WHEN 'down' THEN -1 ELSE 0 END AS stance
FROM top_articles t JOIN news_sentiment USING (article_id) JOIN selected_signals USING (run_id, row_no)
