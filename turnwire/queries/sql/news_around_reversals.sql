WITH reversals AS (
    SELECT DISTINCT term, reversal_date::DATE AS reversal_day, lower(direction) AS direction
    FROM typed_signals JOIN normalize_names USING (company_name)
    WHERE term IS NOT NULL AND reversal_date IS NOT NULL AND lower(direction) IN ('up', 'down')
), near AS (
    SELECT r.*, published_date < reversal_day AS is_before, positive_hits - negative_hits AS balance,
        positive_hits + negative_hits AS hits
    FROM reversals r
    LEFT JOIN term_mentions m ON m.term = r.term AND published_date - reversal_day BETWEEN -7 AND 6
    LEFT JOIN news_sentiment USING (article_id)
)
SELECT term, reversal_day, direction, count(*) FILTER (is_before) AS articles_before,
    count(*) FILTER (NOT is_before) AS articles_after,
    sum(balance) FILTER (is_before) / nullif(sum(hits) FILTER (is_before), 0) AS sentiment_before,
    sum(balance) FILTER (NOT is_before) / nullif(sum(hits) FILTER (NOT is_before), 0) AS sentiment_after
FROM near
GROUP BY ALL
