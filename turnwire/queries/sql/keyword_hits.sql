WITH phrases AS (
    SELECT run_id, lower(unnest([search_query, company_name, symbol])) AS phrase FROM resolved_signals
), keywords AS (
    SELECT DISTINCT run_id,
        unnest(list_append(regexp_extract_all(phrase, '[^\t-\r\x1c-\x1f\x85\pZ]+'), phrase)) AS keyword
    FROM phrases
    WHERE phrase <> ''
)
SELECT run_id, keyword,
    CASE WHEN contains(lower(document_text), keyword) THEN regexp_matches(lower(document_text),
        if(regexp_matches(keyword, '^[\pL\pN_]'), '(^|[^\pL\pN_])', '[\pL\pN_]') || regexp_escape(keyword)
        || if(regexp_matches(keyword, '[\pL\pN_]$'), '($|[^\pL\pN_])', '[\pL\pN_]')) ELSE false END AS is_found
FROM keywords JOIN scan_document_text USING (run_id)
WHERE status = 'ok'
