WITH lists AS (
    SELECT file_path[12:-6] AS watchlist, json_extract(try_cast(file_text AS JSON), '$[*]') AS entries
    FROM config_files
    WHERE file_path LIKE 'watchlists/%.json'
)
SELECT watchlist, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) ->> 'Ticker' AS symbol,
    unnest(entries) ->> 'Company Name' AS company_name
FROM lists
WHERE len(entries) = len(list_filter(entries, lambda e: json_type(e) = 'OBJECT'))
