WITH addressed AS (
    SELECT run_id, regexp_extract_all(
        recipients, '[^,\t-\r\x1c-\x1f\x85\pZ]([^,]*[^,\t-\r\x1c-\x1f\x85\pZ])?') AS addresses
    FROM signal_runs
)
SELECT run_id, array_to_string(addresses, ', ') AS recipients, len(addresses)::INT AS recipient_count,
    'Summary and Analysis' AS subject, 'Please see the attached PDF document.' AS body,
    string_split(file_name, '/')[-1] AS attachment_name
FROM addressed JOIN scan_document_text USING (run_id)
WHERE status = 'ok' AND len(addresses) > 0
