WITH listings AS (
    SELECT run_id, '| Symbol | Company Name | Reversal Date | Direction | Reversal Price | HR1 Value '
        || E'| Last Close Price |\n|' || repeat(' --- |', 7)
        || string_agg(E'\n| ' || array_to_string(list_transform(
            [symbol, company_name, reversal_date, direction, reversal_price, hr1_value, last_close_price],
            lambda cell: regexp_replace(cell, '[|\r\n]', ' ', 'g')), ' | ') || ' |', '' ORDER BY pos) AS listing
    FROM signal_listing
    GROUP BY run_id
), answers AS (
    SELECT run_id, string_agg('### ' || title || E'\n\n' || response, E'\n\n' ORDER BY prompt_no) AS analysis
    FROM generate_responses JOIN scan_prompts USING (prompt_no)
    WHERE file_path = 'prompts/analysis.txt'
    GROUP BY run_id
)
SELECT run_id, run_date, 'Summary-' || run_date || '.md' AS report_name,
    concat_ws(E'\n\n', '# Signal Report - ' || run_date, '## Subset Data Listing',
        coalesce(listing, 'No data available.'), '## Analysis', analysis,
        'This content was created with Artificial Intelligence',
        'Generated on: ' || strftime(started_at, '%Y-%m-%d %H:%M:%S')) AS report
FROM sound_runs LEFT JOIN listings USING (run_id) LEFT JOIN answers USING (run_id)
