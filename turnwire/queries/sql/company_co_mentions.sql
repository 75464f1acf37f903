WITH named AS (SELECT term, article_id, count(*) OVER (PARTITION BY term) AS articles FROM term_mentions)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS shared_articles, a.articles AS articles_a,
    b.articles AS articles_b, count(*) / (a.articles + b.articles - count(*)) AS jaccard
FROM named a JOIN named b ON a.article_id = b.article_id AND a.term < b.term
GROUP BY a.term, b.term, a.articles, b.articles
HAVING count(*) >= 2
