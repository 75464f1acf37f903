SELECT term, as_of,
    row_number() OVER (PARTITION BY term, as_of ORDER BY mentions DESC, published_date DESC, article_id)::INT
        AS article_rank,
    article_id, mentions, published_date
FROM match_news
QUALIFY article_rank <= 5
