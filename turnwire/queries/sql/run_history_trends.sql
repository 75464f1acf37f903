WITH weeks AS (
    SELECT split_part(input_filename, '_', 1) AS feed,
        date_trunc('week', try_cast(regexp_extract(created_at, '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS week_start,
        count(*) AS records, avg(word_count) AS mean_words,
        avg(flesch_kincaid_grade) FILTER (isfinite(flesch_kincaid_grade)) AS mean_grade,
        avg(cosine_relevance) FILTER (isfinite(cosine_relevance)) AS mean_relevance,
        avg(relevance_keywords_found) AS mean_keywords, count(*) FILTER (cosine_relevance = 0) AS irrelevant_reports
    FROM run_history
    WHERE week_start IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, p.mean_relevance AS previous_mean_relevance
FROM weeks w LEFT JOIN weeks p ON p.feed = w.feed AND p.week_start = w.week_start - 7
