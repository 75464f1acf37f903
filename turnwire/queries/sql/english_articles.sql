-- The distinct English articles with their day and their words; a pipe parts title from body.
SELECT DISTINCT article_id, url, news_source.name AS source_name, title, fetched_at,
    try_cast(regexp_extract(published_at, '^\d{4}-\d\d-\d\d') AS DATE) AS published_date,
    regexp_extract_all(lower(coalesce(title, '')), '[\pL\pN]+') || ['|']
        || regexp_extract_all(lower(coalesce(body, '')), '[\pL\pN]+') AS words
FROM news_articles
WHERE lang = 'en'
