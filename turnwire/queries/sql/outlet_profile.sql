SELECT coalesce(source_name, 'Unknown') AS source_name, count(*) AS articles,
    count(*) FILTER (fetched_at::DATE - published_date > 1) AS late_articles,
    sum(positive_hits - negative_hits) / greatest(sum(positive_hits + negative_hits), 1) AS sentiment,
    coalesce(sum(uses), 0)::BIGINT AS citations, count(uses) AS cited_articles
FROM english_articles
JOIN news_sentiment USING (article_id)
LEFT JOIN (SELECT article_id, count(*) AS uses FROM top_articles GROUP BY ALL) USING (article_id)
GROUP BY ALL
