WITH answers AS (
    SELECT DISTINCT call_id, regexp_extract_all(coalesce(reply, ''), '[^\t-\r\x1c-\x1f\x85\pZ]+') AS words
    FROM model_calls
    WHERE outcome = 'ok'
)
SELECT call_id, len(words) AS word_count,
    greatest(len(list_filter(words, lambda w: w[-1] IN ('.', '!', '?'))), 1) AS sentence_count,
    coalesce(list_sum(list_transform(
        words, lambda w: greatest(len(regexp_extract_all(w, '[aeiouyAEIOUY]+')), 1))), 0)::BIGINT AS syllable_count,
    if(word_count = 0, 0, 0.39 * (word_count / sentence_count) + 11.8 * (syllable_count / word_count) - 15.59)
        AS flesch_kincaid_grade
FROM answers
