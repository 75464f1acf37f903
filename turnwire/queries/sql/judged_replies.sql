-- Lookup replies with their entries, and whether all of these are well formed.
WITH unfenced AS (
    SELECT *, regexp_replace(
        replace(replace(reply, '```json', ''), '```', ''),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS text
    FROM lookup_replies
)
SELECT run_id, received_at, try_cast(text AS JSON) AS document, json_extract(document, '$[*]') AS entries,
    coalesce(json_type(document) = 'ARRAY' AND len(entries) = len(list_filter(entries, lambda e:
        json_type(e, '$.Symbol') IN ('VARCHAR', 'NULL') AND json_type(e, '$.SearchQuery') IN ('VARCHAR', 'NULL')
    )), false) AS is_valid
FROM unfenced
