WITH split AS (
    SELECT run_id, regexp_split_to_array(
        regexp_replace(lower(document_text), '[^a-z\t-\r\x1c-\x1f\x85\pZ]', '', 'g'), '[^a-z]+') AS pieces,
        (SELECT coalesce(list(word), []) FROM word_lists WHERE list_name = 'stop') AS stop_words
    FROM scan_document_text
    WHERE status = 'ok'
)
SELECT run_id, len(tokens) AS token_count, coalesce(array_to_string(tokens, ' '), '') AS cleaned_text
FROM (SELECT run_id, list_filter(pieces, lambda w: len(w) > 1 AND w NOT IN stop_words) AS tokens FROM split)
