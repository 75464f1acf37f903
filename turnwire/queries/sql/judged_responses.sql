-- Search responses with what their bodies say.
SELECT *, if(error_message IS NULL, try_cast(body AS JSON), NULL) AS document,
    coalesce(json_type(document) = 'OBJECT', false) AS is_readable,
    coalesce((document ->> '$.status') = 'ok', false) AS is_ok,
    if(is_ok, json_extract(document, '$.articles[*]'), []) AS entries
FROM search_responses
