WITH files AS (
    SELECT file_path, string_split(regexp_replace(file_text, '\r\n?', E'\n', 'g'), E'\n\n') AS pieces
    FROM config_files
    WHERE starts_with(file_path, 'prompts/')
), stripped AS (
    SELECT file_path, generate_subscripts(pieces, 1) AS place,
        regexp_replace(unnest(pieces), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS prompt_text
    FROM files
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY place)::INT AS prompt_no,
    split_part(prompt_text, E'\n', 1) AS title, prompt_text
FROM stripped
WHERE prompt_text <> ''
