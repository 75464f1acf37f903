SELECT run_id, prompt_no, title,
    concat(E'You are a financial analyst.\nCONTEXT: ',
        (SELECT file_text[:10000] FROM config_files WHERE file_path = 'primer.txt'),
        E'\nNEWS SUMMARY: ', digest[:10000], E'\nDATA: ', data_json, E'\nTASK: ', prompt_text) AS full_prompt,
    length(digest) > 10000 AS digest_cut
FROM write_news_digests JOIN signals_json USING (run_id) JOIN scan_prompts ON file_path = 'prompts/analysis.txt'
