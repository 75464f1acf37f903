SELECT run_id, run_date, 'NewsSummary-' || run_date || '.txt' AS file_name,
    concat('News Summary generated on ', run_date, E'\n', repeat('=', 50), E'\n\n',
        string_agg(section, '' ORDER BY pos)) AS digest
FROM sound_runs LEFT JOIN digest_sections USING (run_id)
GROUP BY run_id, run_date
