-- How often each article names each company: the places from which every word of the term is where it should be.
WITH term_words AS (
    SELECT term, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS step
    FROM (SELECT DISTINCT term, string_split(term, ' ') AS words FROM normalize_names)
), article_words AS (
    SELECT article_id, published_date, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM english_articles
), needed_words AS MATERIALIZED (
    SELECT t.term, t.length, article_id, a.place AS start, a.place + t.step AS place, t.word
    FROM article_words a JOIN term_words opening USING (word) JOIN term_words t USING (term)
    WHERE opening.step = 0
), occurrences AS (
    SELECT term, article_id, published_date
    FROM needed_words JOIN article_words USING (article_id, place, word)
    GROUP BY term, length, article_id, published_date, start
    HAVING count(*) = length
)
SELECT *, count(*)::INT AS mentions FROM occurrences GROUP BY ALL
