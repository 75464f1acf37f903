WITH names AS (
    SELECT DISTINCT company_name, regexp_extract_all(lower(company_name), '[\pL\pN]+') AS words
    FROM signal_rows
    WHERE company_name IS NOT NULL
), last_kept AS (
    SELECT company_name, max(place) AS place
    FROM (SELECT company_name, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM names)
    WHERE place = 1 OR word NOT IN (SELECT word FROM word_lists WHERE list_name = 'suffix')
    GROUP BY ALL
)
SELECT company_name, array_to_string(words[1:place], ' ') AS term
FROM names LEFT JOIN last_kept USING (company_name)
