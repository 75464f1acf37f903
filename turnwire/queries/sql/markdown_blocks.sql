SELECT call_id, block_no,
    CASE WHEN in_table THEN 'table' WHEN text LIKE '# %' THEN 'heading1' WHEN text LIKE '## %' THEN 'heading2'
        WHEN text LIKE '### %' THEN 'heading3' WHEN text LIKE '* %' THEN 'bullet'
        WHEN regexp_full_match(text, '[\t-\r\x1c-\x1f\x85\pZ]*') THEN 'blank' ELSE 'paragraph' END AS kind,
    CASE kind WHEN 'table' THEN text WHEN 'blank' THEN '' WHEN 'heading2' THEN text[4:] WHEN 'heading3' THEN text[5:]
        WHEN 'paragraph'
            THEN regexp_replace(regexp_replace(text, '\*\*(.*?)\*\*', '<b>\1</b>', 'g'), '\*(.*?)\*', '<i>\1</i>', 'g')
        ELSE text[3:] END AS block_text
FROM (
    SELECT call_id, block_no, in_table, string_agg(line, E'\n' ORDER BY line_no) AS text
    FROM reply_lines
    GROUP BY ALL
)
