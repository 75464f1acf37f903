SELECT response_id, article_no::INT AS article_no, run_id, symbol, entry ->> '$.title' AS title,
    entry ->> '$.source.name' AS source_name, (entry ->> '$.publishedAt')[:10] AS published, entry ->> '$.url' AS url,
    printf(E'- **%s** (%s) - %s\n  %s\n', coalesce(title, 'None'), coalesce(source_name, 'None'),
        coalesce(published, 'None'), coalesce(url, 'None')) AS digest_line
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS article_no FROM judged_responses)
