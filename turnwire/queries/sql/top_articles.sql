SELECT run_id, row_no, article_rank, symbol, article_id, mentions, t.published_date, title, source_name, url
FROM searching_signals JOIN stream_top_articles t USING (term, as_of) JOIN english_articles USING (article_id)
