SELECT term, as_of, article_id, published_date, mentions
FROM (SELECT DISTINCT term, as_of FROM searching_signals) JOIN term_mentions USING (term)
WHERE published_date BETWEEN as_of - 7 AND as_of
