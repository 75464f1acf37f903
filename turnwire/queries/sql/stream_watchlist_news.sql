WITH names AS (
    SELECT watchlist, regexp_extract_all(lower(company_name), '[\pL\pN]+') AS words,
        (SELECT coalesce(list(word), []) FROM word_lists WHERE list_name = 'suffix') AS suffixes
    FROM scan_watchlists
), watched AS (
    SELECT DISTINCT watchlist,
        array_to_string(words[1:list_max(list_transform(words, lambda w, i: if(w IN suffixes, 1, i)))], ' ') AS term
    FROM names
), texts AS (
    SELECT article_id, published_date, ' ' || array_to_string(words, ' ') || ' ' AS text FROM english_articles
)
SELECT watchlist, term, published_date, count(*) AS articles, count(*) FILTER (sentiment > 0) AS positive_articles,
    count(*) FILTER (sentiment < 0) AS negative_articles
FROM watched JOIN texts ON contains(text, ' ' || term || ' ') JOIN news_sentiment USING (article_id)
WHERE published_date IS NOT NULL
GROUP BY ALL
