WITH daily AS (
    SELECT term, published_date, count(*) AS articles FROM term_mentions WHERE published_date IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(p.articles), 0)::BIGINT AS prior_articles,
    d.articles >= 3 AND 7 * d.articles > 3 * prior_articles AS is_spike
FROM daily d LEFT JOIN daily p ON p.term = d.term AND d.published_date - p.published_date BETWEEN 1 AND 7
GROUP BY d.term, d.published_date, d.articles
