SELECT run_id, file_name, if(error_message IS NULL AND page_texts IS NOT NULL, 'ok', 'error') AS status,
    if(status = 'ok', len(page_texts), NULL)::INT AS page_count,
    if(status = 'ok', coalesce(array_to_string(page_texts, ''), ''), NULL) AS document_text,
    if(status = 'ok', NULL, coalesce(error_message, 'no pages')) AS message
FROM report_documents
