WITH hits AS (
    SELECT article_id, list_name
    FROM (SELECT article_id, unnest(words) AS word FROM english_articles)
    LEFT JOIN (SELECT DISTINCT * FROM word_lists) USING (word)
)
SELECT article_id, count(*) FILTER (list_name = 'positive') AS positive_hits,
    count(*) FILTER (list_name = 'negative') AS negative_hits,
    (positive_hits - negative_hits) / greatest(positive_hits + negative_hits, 1) AS sentiment,
    count(*) FILTER (list_name = 'macro') AS macro_hits, count(*) FILTER (list_name = 'sector') AS sector_hits,
    count(*) FILTER (list_name = 'company') AS company_hits,
    CASE WHEN company_hits >= greatest(macro_hits, sector_hits, 1) THEN 'company'
        WHEN macro_hits >= greatest(sector_hits, 1) THEN 'macro' WHEN sector_hits > 0 THEN 'sector' END AS catalyst
FROM hits
GROUP BY article_id
